-- Every event of the second with the most click rows (ties to the earliest).
WITH s AS (
    SELECT timestamp FROM ad_events WHERE eventType = 'click' AND timestamp IS NOT NULL
    GROUP BY timestamp ORDER BY COUNT(*) DESC, timestamp LIMIT 1)
SELECT seq, topic, eventType, uid, timestamp, ip, impressionId
FROM ad_events WHERE timestamp = (SELECT timestamp FROM s)
