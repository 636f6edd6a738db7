-- Per user: click rows and their non-null fields.
SELECT uid, COUNT(*) AS rows, COUNT(timestamp) AS n_timestamp, COUNT(ip) AS n_ip,
       COUNT(impressionId) AS n_impressionId
FROM ad_events WHERE eventType = 'click' AND uid IS NOT NULL GROUP BY uid
