-- Per event type and field: count, distinct, most frequent value, time range.
WITH cells AS (
    SELECT eventType AS event_type, 'uid' AS "column", CAST(uid AS VARCHAR) AS value, NULL::BIGINT AS num FROM ad_events WHERE eventType IN ('click', 'display') AND uid IS NOT NULL
    UNION ALL SELECT eventType AS event_type, 'ip' AS "column", CAST(ip AS VARCHAR) AS value, NULL::BIGINT AS num FROM ad_events WHERE eventType IN ('click', 'display') AND ip IS NOT NULL
    UNION ALL SELECT eventType AS event_type, 'impressionId' AS "column", CAST(impressionId AS VARCHAR) AS value, NULL::BIGINT AS num FROM ad_events WHERE eventType IN ('click', 'display') AND impressionId IS NOT NULL
    UNION ALL SELECT eventType AS event_type, 'timestamp' AS "column", CAST(timestamp AS VARCHAR) AS value, timestamp AS num FROM ad_events WHERE eventType IN ('click', 'display') AND timestamp IS NOT NULL),
freq AS (SELECT event_type, "column", value, num, COUNT(*) AS f FROM cells GROUP BY ALL),
summary AS (
    SELECT event_type, "column", SUM(f)::BIGINT AS count, COUNT(*) AS unique,
           arg_min(value, (-f, num, value)) AS top, MAX(f) AS freq, MIN(num) AS first, MAX(num) AS last
    FROM freq GROUP BY ALL),
grid AS (
    SELECT * FROM (VALUES ('click'), ('display')) t(event_type),
                  (VALUES ('uid'), ('ip'), ('impressionId'), ('timestamp')) c("column"))
SELECT g.event_type, g."column", COALESCE(s.count, 0) AS count, COALESCE(s.unique, 0) AS unique,
       s.top, s.freq, s.first, s.last
FROM grid g LEFT JOIN summary s USING (event_type, "column")
