-- Event-time columns from epoch seconds (ts compared as epoch microseconds).
SELECT seq, make_timestamp(timestamp * 1000000) AS ts, timestamp * 1000 AS ts_ms,
       CAST(((timestamp // 60) % 60 + 60) % 60 AS INTEGER) AS minute,
       strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d') AS day
FROM ad_events
