-- 10-bin histogram of the whole-period per-user rate.
WITH rates AS (
    SELECT uid, COUNT(*) FILTER (WHERE eventType = 'display') AS displays, COUNT(*) FILTER (WHERE eventType = 'click') AS clicks,
           (COUNT(*) FILTER (WHERE eventType = 'click'))::DOUBLE / COUNT(*) FILTER (WHERE eventType = 'display') AS rate
    FROM ad_events WHERE uid IS NOT NULL GROUP BY uid HAVING COUNT(*) FILTER (WHERE eventType = 'display') > 0), vals AS (SELECT rate AS x FROM rates),
b0 AS (SELECT MIN(x) AS lo0, MAX(x) AS hi0 FROM vals),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
counts AS (
    SELECT LEAST(CAST(floor((x - lo) * 10 / (hi - lo)) AS BIGINT), 9) AS bin, COUNT(*) AS n
    FROM vals, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 10) AS bin_lo,
       lo + g.bin * ((hi - lo) / 10) + (hi - lo) / 10 AS bin_hi, COALESCE(counts.n, 0) AS n
FROM b, range(10) g(bin) LEFT JOIN counts ON counts.bin = g.bin
