-- Displays left-joined to clicks on impression id.
SELECT d.seq, d.uid, d.timestamp, d.ip, d.impressionId,
       c.seq AS seq_clicks, c.uid AS uid_clicks, c.timestamp AS timestamp_clicks, c.ip AS ip_clicks
FROM (SELECT * FROM ad_events WHERE eventType = 'display') d
LEFT JOIN (SELECT * FROM ad_events WHERE eventType = 'click') c ON d.impressionId = c.impressionId
