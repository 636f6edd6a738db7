-- Clicks less than 2 s after the same user's previous click.
WITH c AS (
    SELECT seq, uid AS key, timestamp,
           timestamp - LAG(timestamp) OVER (PARTITION BY uid ORDER BY timestamp, seq) AS gap
    FROM ad_events
    WHERE topic = 'clicks' AND uid IS NOT NULL AND timestamp IS NOT NULL)
SELECT seq, key, timestamp, gap FROM c WHERE gap < 2
