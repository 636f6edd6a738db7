-- Events whose ip's click-through rate since its last expiry (1 h) is too high.
WITH ev AS (
    SELECT *, ip AS key, CASE WHEN eventType = 'display' THEN 1 ELSE 0 END AS is_display
    FROM ad_events WHERE ip IS NOT NULL AND timestamp IS NOT NULL),
reset AS (
    SELECT *, COUNT(*) OVER (PARTITION BY key ORDER BY timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 3600 PRECEDING) AS reset_no
    FROM ev),
counted AS (
    SELECT *,
           COUNT(*) OVER run AS n,
           SUM(is_display) OVER run AS displays
    FROM reset
    WINDOW run AS (PARTITION BY key, reset_no ORDER BY timestamp, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, key, eventType, uid, timestamp, ip, impressionId,
       displays, n - displays AS clicks, (n - displays)::DOUBLE / displays AS rate
FROM counted
WHERE displays >= 10 AND (n - displays)::DOUBLE / displays > 0.1
