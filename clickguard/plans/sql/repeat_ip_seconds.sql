-- Seconds in which some address clicked more than once.
SELECT timestamp AS second, COUNT(ip)::DOUBLE / COUNT(DISTINCT ip) AS ratio
FROM ad_events WHERE eventType = 'click' AND timestamp IS NOT NULL GROUP BY timestamp
HAVING COUNT(DISTINCT ip) > 0 AND COUNT(ip)::DOUBLE / COUNT(DISTINCT ip) > 1
