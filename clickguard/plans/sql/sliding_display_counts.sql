-- Display rows per user in 10 s windows sliding every 5 s.
WITH d AS (
    SELECT uid, timestamp - ((timestamp % 5) + 5) % 5 AS s1 FROM ad_events
    WHERE topic = 'displays' AND uid IS NOT NULL AND timestamp IS NOT NULL),
w AS (SELECT uid, s1 AS window_start FROM d UNION ALL SELECT uid, s1 - 5 FROM d)
SELECT uid, window_start, window_start + 10 AS window_end, COUNT(*) AS n FROM w GROUP BY 1, 2
