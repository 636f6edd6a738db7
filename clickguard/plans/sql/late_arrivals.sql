-- Events more than 10 s behind the newest event time already received by their collector.
WITH s AS (
    SELECT seq, timestamp,
           MAX(timestamp) OVER (PARTITION BY seq >> 40 ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
    FROM ad_events WHERE timestamp IS NOT NULL)
SELECT seq, timestamp, max_seen, max_seen - timestamp AS behind
FROM s WHERE max_seen IS NOT NULL AND timestamp < max_seen - 10
