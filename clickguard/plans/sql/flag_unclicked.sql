-- Each display with its number of matching clicks.
WITH joined AS (
    SELECT d.seq, d.uid, d.timestamp, d.ip, d.impressionId,
           c.seq AS seq_clicks, c.uid AS uid_clicks, c.ip AS ip_clicks
    FROM (SELECT * FROM ad_events WHERE eventType = 'display') d
    LEFT JOIN (SELECT * FROM ad_events WHERE eventType = 'click') c ON d.impressionId = c.impressionId)
SELECT seq, impressionId, COUNT(seq_clicks) AS matched_clicks, COUNT(seq_clicks) = 0 AS unclicked
FROM joined GROUP BY seq, impressionId
