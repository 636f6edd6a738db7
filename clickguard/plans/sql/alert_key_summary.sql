-- Alerts per detector, key type and key, with their time range and spread.
WITH ctr_ip_ev AS (
    SELECT *, ip AS key, CASE WHEN eventType = 'display' THEN 1 ELSE 0 END AS is_display
    FROM ad_events WHERE ip IS NOT NULL AND timestamp IS NOT NULL),
ctr_ip_reset AS (
    SELECT *, COUNT(*) OVER (PARTITION BY key ORDER BY timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 3600 PRECEDING) AS reset_no
    FROM ctr_ip_ev),
ctr_ip AS (
    SELECT 'ctr' AS detector, 'ip' AS key_type, key, seq, eventType, uid, timestamp, ip, impressionId
    FROM (SELECT *, COUNT(*) OVER run AS n, SUM(is_display) OVER run AS displays
          FROM ctr_ip_reset
          WINDOW run AS (PARTITION BY key, reset_no ORDER BY timestamp, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    WHERE displays >= 10 AND (n - displays)::DOUBLE / displays > 0.1),
ctr_uid_ev AS (
    SELECT *, uid AS key, CASE WHEN eventType = 'display' THEN 1 ELSE 0 END AS is_display
    FROM ad_events WHERE uid IS NOT NULL AND timestamp IS NOT NULL),
ctr_uid_reset AS (
    SELECT *, COUNT(*) OVER (PARTITION BY key ORDER BY timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 3600 PRECEDING) AS reset_no
    FROM ctr_uid_ev),
ctr_uid AS (
    SELECT 'ctr' AS detector, 'uid' AS key_type, key, seq, eventType, uid, timestamp, ip, impressionId
    FROM (SELECT *, COUNT(*) OVER run AS n, SUM(is_display) OVER run AS displays
          FROM ctr_uid_reset
          WINDOW run AS (PARTITION BY key, reset_no ORDER BY timestamp, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    WHERE displays >= 10 AND (n - displays)::DOUBLE / displays > 0.1),
rapid_click_ip_ev AS (
    SELECT *, ip AS key, CASE WHEN eventType = 'display' THEN 1 ELSE 0 END AS is_display
    FROM ad_events WHERE ip IS NOT NULL AND timestamp IS NOT NULL AND topic = 'clicks'),
rapid_click_ip_reset AS (
    SELECT *, COUNT(*) OVER (PARTITION BY key ORDER BY timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS reset_no
    FROM rapid_click_ip_ev),
rapid_click_ip AS (
    SELECT 'rapid_click' AS detector, 'ip' AS key_type, key, seq, eventType, uid, timestamp, ip, impressionId
    FROM (SELECT *, COUNT(*) OVER run AS n, SUM(is_display) OVER run AS displays
          FROM rapid_click_ip_reset
          WINDOW run AS (PARTITION BY key, reset_no ORDER BY timestamp, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    WHERE n > 1),
rapid_click_uid_ev AS (
    SELECT *, uid AS key, CASE WHEN eventType = 'display' THEN 1 ELSE 0 END AS is_display
    FROM ad_events WHERE uid IS NOT NULL AND timestamp IS NOT NULL AND topic = 'clicks'),
rapid_click_uid_reset AS (
    SELECT *, COUNT(*) OVER (PARTITION BY key ORDER BY timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS reset_no
    FROM rapid_click_uid_ev),
rapid_click_uid AS (
    SELECT 'rapid_click' AS detector, 'uid' AS key_type, key, seq, eventType, uid, timestamp, ip, impressionId
    FROM (SELECT *, COUNT(*) OVER run AS n, SUM(is_display) OVER run AS displays
          FROM rapid_click_uid_reset
          WINDOW run AS (PARTITION BY key, reset_no ORDER BY timestamp, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    WHERE n > 1),
alerts AS (
    SELECT * FROM ctr_ip
    UNION ALL SELECT * FROM ctr_uid
    UNION ALL SELECT * FROM rapid_click_ip
    UNION ALL SELECT * FROM rapid_click_uid)
SELECT detector, key_type, key, COUNT(*) AS alerts, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts,
       COUNT(DISTINCT uid) AS uids, COUNT(DISTINCT ip) AS ips
FROM alerts GROUP BY detector, key_type, key
