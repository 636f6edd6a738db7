-- JSON-lines dump lines as typed events (wrapped lines unwrapped), bad lines rejected.
WITH lines AS (
    SELECT file_name, line_no, line FROM dump_lines
    WHERE file_name LIKE '%.jsonl' AND trim(line) <> ''),
outer_json AS (
    SELECT *, CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS oj
    FROM lines),
parsed AS (
    SELECT *, CASE WHEN json_type(oj, '$.value') = 'OBJECT' THEN oj -> '$.value' ELSE oj END AS js
    FROM outer_json),
decoded AS (
    SELECT *,
           COALESCE(js IS NOT NULL
             AND json_type(js, '$.eventType') IN ('VARCHAR', 'NULL')
             AND json_type(js, '$.uid') IN ('VARCHAR', 'NULL')
             AND json_type(js, '$.ip') IN ('VARCHAR', 'NULL')
             AND json_type(js, '$.impressionId') IN ('VARCHAR', 'NULL')
             AND json_type(js, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'NULL'), FALSE) AS ok
    FROM parsed)
SELECT file_name, line_no,
       CASE WHEN ok THEN 'ok' ELSE 'reject' END AS status,
       CASE WHEN ok THEN js ->> '$.eventType' END AS eventType,
       CASE WHEN ok THEN js ->> '$.uid' END AS uid,
       CASE WHEN ok THEN CAST(js ->> '$.timestamp' AS BIGINT) END AS timestamp,
       CASE WHEN ok THEN js ->> '$.ip' END AS ip,
       CASE WHEN ok THEN js ->> '$.impressionId' END AS impressionId
FROM decoded
