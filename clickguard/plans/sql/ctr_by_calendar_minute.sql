-- Joined click-through rate per calendar minute and user.
WITH joined AS (
    SELECT d.seq, d.uid, d.timestamp, d.ip, d.impressionId,
           c.seq AS seq_clicks, c.uid AS uid_clicks, c.ip AS ip_clicks
    FROM (SELECT * FROM ad_events WHERE eventType = 'display') d
    LEFT JOIN (SELECT * FROM ad_events WHERE eventType = 'click') c ON d.impressionId = c.impressionId)
SELECT timestamp - ((timestamp % 60) + 60) % 60 AS minute_start, uid, COUNT(*) AS displays,
       COUNT(uid_clicks) AS clicks, COUNT(uid_clicks)::DOUBLE / COUNT(*) AS rate
FROM joined WHERE timestamp IS NOT NULL AND uid IS NOT NULL GROUP BY 1, 2
