-- Type and completeness of every archived column.
SELECT 'seq' AS "column", 'bigint' AS type, COUNT(seq) AS non_null, COUNT(*) AS rows FROM ad_events
UNION ALL SELECT 'topic' AS "column", 'string' AS type, COUNT(topic) AS non_null, COUNT(*) AS rows FROM ad_events
UNION ALL SELECT 'received_at' AS "column", 'timestamp' AS type, COUNT(received_at) AS non_null, COUNT(*) AS rows FROM ad_events
UNION ALL SELECT 'eventType' AS "column", 'string' AS type, COUNT(eventType) AS non_null, COUNT(*) AS rows FROM ad_events
UNION ALL SELECT 'uid' AS "column", 'string' AS type, COUNT(uid) AS non_null, COUNT(*) AS rows FROM ad_events
UNION ALL SELECT 'timestamp' AS "column", 'bigint' AS type, COUNT(timestamp) AS non_null, COUNT(*) AS rows FROM ad_events
UNION ALL SELECT 'ip' AS "column", 'string' AS type, COUNT(ip) AS non_null, COUNT(*) AS rows FROM ad_events
UNION ALL SELECT 'impressionId' AS "column", 'string' AS type, COUNT(impressionId) AS non_null, COUNT(*) AS rows FROM ad_events
