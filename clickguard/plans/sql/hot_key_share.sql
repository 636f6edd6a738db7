-- Per UTC day and key type: the busiest key and its share of the day's non-null rows.
WITH cells AS (
    SELECT strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d') AS day, 'ip' AS key_type, ip AS key
    FROM ad_events WHERE timestamp IS NOT NULL AND ip IS NOT NULL
    UNION ALL
    SELECT strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d'), 'uid', uid
    FROM ad_events WHERE timestamp IS NOT NULL AND uid IS NOT NULL
    UNION ALL
    SELECT strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d'), 'impressionId', impressionId
    FROM ad_events WHERE timestamp IS NOT NULL AND impressionId IS NOT NULL),
per_key AS (SELECT day, key_type, key, COUNT(*) AS n FROM cells GROUP BY ALL)
SELECT day, key_type, SUM(n)::BIGINT AS rows, arg_min(key, (-n, key)) AS top_key, MAX(n) AS top_rows,
       MAX(n)::DOUBLE / SUM(n) AS share
FROM per_key GROUP BY day, key_type
