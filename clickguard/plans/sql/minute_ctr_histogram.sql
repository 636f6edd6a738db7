-- 100-bin histogram of the minute-and-user rate over groups with more than 15 displays.
WITH joined AS (
    SELECT d.seq, d.uid, d.timestamp, d.ip, d.impressionId,
           c.seq AS seq_clicks, c.uid AS uid_clicks, c.ip AS ip_clicks
    FROM (SELECT * FROM ad_events WHERE eventType = 'display') d
    LEFT JOIN (SELECT * FROM ad_events WHERE eventType = 'click') c ON d.impressionId = c.impressionId), groups AS (
    SELECT CAST(((timestamp // 60) % 60 + 60) % 60 AS INTEGER) AS minute, uid, COUNT(*) AS displays, COUNT(uid_clicks) AS clicks,
           COUNT(uid_clicks)::DOUBLE / COUNT(*) AS rate
    FROM joined WHERE timestamp IS NOT NULL AND uid IS NOT NULL
    GROUP BY 1, 2), vals AS (SELECT rate::DOUBLE AS x FROM groups WHERE displays > 15),
b0 AS (SELECT MIN(x) AS lo0, MAX(x) AS hi0 FROM vals),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
counts AS (
    SELECT LEAST(CAST(floor((x - lo) * 100 / (hi - lo)) AS BIGINT), 99) AS bin, COUNT(*) AS n
    FROM vals, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 100) AS bin_lo,
       lo + g.bin * ((hi - lo) / 100) + (hi - lo) / 100 AS bin_hi, COALESCE(counts.n, 0) AS n
FROM b, range(100) g(bin) LEFT JOIN counts ON counts.bin = g.bin
