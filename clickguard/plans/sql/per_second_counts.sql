-- Per second: displays and their non-null fields.
SELECT timestamp AS second, COUNT(*) AS rows, COUNT(uid) AS n_uid, COUNT(ip) AS n_ip,
       COUNT(impressionId) AS n_impressionId
FROM ad_events WHERE eventType = 'display' AND timestamp IS NOT NULL GROUP BY timestamp
