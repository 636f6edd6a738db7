-- Per topic and partition: records, valid, rejects and null payloads.
WITH raw AS (SELECT topic, kafka_partition, decode(value) AS raw FROM topic_records),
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
SELECT topic, kafka_partition, COUNT(*) AS records, COUNT(*) FILTER (WHERE ok) AS valid,
       COUNT(*) FILTER (WHERE NOT ok) AS rejects, COUNT(*) FILTER (WHERE raw IS NULL) AS null_values
FROM decoded GROUP BY topic, kafka_partition
