-- Per display address: joined rows, with display uid, with a click, with a click ip.
WITH joined AS (
    SELECT d.seq, d.uid, d.timestamp, d.ip, d.impressionId,
           c.seq AS seq_clicks, c.uid AS uid_clicks, c.ip AS ip_clicks
    FROM (SELECT * FROM ad_events WHERE eventType = 'display') d
    LEFT JOIN (SELECT * FROM ad_events WHERE eventType = 'click') c ON d.impressionId = c.impressionId)
SELECT ip, COUNT(*) AS rows, COUNT(uid) AS n_uid, COUNT(seq_clicks) AS clicks, COUNT(ip_clicks) AS click_ips
FROM joined WHERE ip IS NOT NULL GROUP BY ip
