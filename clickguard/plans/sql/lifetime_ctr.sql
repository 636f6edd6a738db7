-- Never-expiring per-user rate attached to every click record.
WITH c AS (
    SELECT seq, uid, timestamp, topic,
           SUM(CASE WHEN topic = 'displays' THEN 1 ELSE 0 END) OVER run AS displays,
           SUM(CASE WHEN topic = 'clicks' THEN 1 ELSE 0 END) OVER run AS clicks
    FROM ad_events
    WHERE uid IS NOT NULL AND timestamp IS NOT NULL AND topic IN ('displays', 'clicks')
    WINDOW run AS (PARTITION BY uid ORDER BY timestamp, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, uid, timestamp, displays, clicks,
       CASE WHEN displays > 0 THEN clicks::DOUBLE / displays END AS rate
FROM c WHERE topic = 'clicks'
