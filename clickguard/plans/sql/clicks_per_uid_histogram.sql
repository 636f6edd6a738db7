-- 100-bin histogram of click rows per user.
WITH vals AS (SELECT COUNT(*)::DOUBLE AS x FROM ad_events WHERE eventType = 'click' AND uid IS NOT NULL GROUP BY uid),
b0 AS (SELECT MIN(x) AS lo0, MAX(x) AS hi0 FROM vals),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
counts AS (
    SELECT LEAST(CAST(floor((x - lo) * 100 / (hi - lo)) AS BIGINT), 99) AS bin, COUNT(*) AS n
    FROM vals, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 100) AS bin_lo,
       lo + g.bin * ((hi - lo) / 100) + (hi - lo) / 100 AS bin_hi, COALESCE(counts.n, 0) AS n
FROM b, range(100) g(bin) LEFT JOIN counts ON counts.bin = g.bin
