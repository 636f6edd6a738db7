-- Raw payloads decoded into events; records that are not valid are rejects.
WITH raw AS (
    SELECT topic, kafka_partition, kafka_offset, decode(value) AS raw FROM topic_records),
parsed AS (
    SELECT *, CASE WHEN json_valid(raw) AND json_type(raw::JSON) = 'OBJECT' THEN raw::JSON END AS js
    FROM raw),
decoded AS (
    SELECT *,
           COALESCE(js IS NOT NULL
             AND json_type(js, '$.eventType') IN ('VARCHAR', 'NULL')
             AND json_type(js, '$.uid') IN ('VARCHAR', 'NULL')
             AND json_type(js, '$.ip') IN ('VARCHAR', 'NULL')
             AND json_type(js, '$.impressionId') IN ('VARCHAR', 'NULL')
             AND json_type(js, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'NULL'), FALSE) AS ok
    FROM parsed)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN ok THEN 'ok' ELSE 'reject' END AS status,
       CASE WHEN ok THEN js ->> '$.eventType' END AS eventType,
       CASE WHEN ok THEN js ->> '$.uid' END AS uid,
       CASE WHEN ok THEN CAST(js ->> '$.timestamp' AS BIGINT) END AS timestamp,
       CASE WHEN ok THEN js ->> '$.ip' END AS ip,
       CASE WHEN ok THEN js ->> '$.impressionId' END AS impressionId,
       raw
FROM decoded
