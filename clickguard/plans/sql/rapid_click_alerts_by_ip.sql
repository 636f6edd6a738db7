-- Clicks from a ip that clicked again before its 2 s timer fired.
WITH ev AS (
    SELECT *, ip AS key, CASE WHEN FALSE THEN 1 ELSE 0 END AS is_display
    FROM ad_events WHERE ip IS NOT NULL AND timestamp IS NOT NULL AND topic = 'clicks'),
reset AS (
    SELECT *, COUNT(*) OVER (PARTITION BY key ORDER BY timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS reset_no
    FROM ev),
counted AS (
    SELECT *,
           COUNT(*) OVER run AS n,
           SUM(is_display) OVER run AS displays
    FROM reset
    WINDOW run AS (PARTITION BY key, reset_no ORDER BY timestamp, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, key, eventType, uid, timestamp, ip, impressionId, n
FROM counted
WHERE n > 1
