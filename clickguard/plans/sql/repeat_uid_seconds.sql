-- Seconds in which some user was shown more than one display.
SELECT timestamp AS second, COUNT(uid)::DOUBLE / COUNT(DISTINCT uid) AS ratio
FROM ad_events WHERE eventType = 'display' AND timestamp IS NOT NULL GROUP BY timestamp
HAVING COUNT(DISTINCT uid) > 0 AND COUNT(uid)::DOUBLE / COUNT(DISTINCT uid) > 1
