-- Alerts and alerting keys under each setting of the rate detector.
WITH keyed AS (
    SELECT k.key_type, CASE k.key_type WHEN 'ip' THEN ip ELSE uid END AS key, seq, timestamp,
           CASE WHEN eventType = 'display' THEN 1 ELSE 0 END AS is_display
    FROM ad_events CROSS JOIN (VALUES ('ip'), ('uid')) k(key_type) WHERE timestamp IS NOT NULL),
resets AS (
    SELECT *, 60 AS horizon_s, COUNT(*) OVER (PARTITION BY key_type, key ORDER BY timestamp
                                              RANGE BETWEEN UNBOUNDED PRECEDING AND 60 PRECEDING) AS reset_no
    FROM keyed WHERE key IS NOT NULL
    UNION ALL
    SELECT *, 3600, COUNT(*) OVER (PARTITION BY key_type, key ORDER BY timestamp
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 3600 PRECEDING)
    FROM keyed WHERE key IS NOT NULL),
counted AS (
    SELECT *, COUNT(*) OVER run AS n, SUM(is_display) OVER run AS displays
    FROM resets
    WINDOW run AS (PARTITION BY key_type, horizon_s, key, reset_no ORDER BY timestamp, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
settings AS (
    SELECT * FROM (VALUES ('ip'), ('uid')) k(key_type), (VALUES (60), (3600)) h(horizon_s),
                  (VALUES (10), (16)) d(min_displays), (VALUES (10), (20), (50)) r(rate_pct))
SELECT s.key_type, s.horizon_s, s.min_displays, s.rate_pct, COUNT(c.key) AS alerts, COUNT(DISTINCT c.key) AS keys
FROM settings s LEFT JOIN counted c
  ON c.key_type = s.key_type AND c.horizon_s = s.horizon_s AND c.displays >= s.min_displays
 AND (c.n - c.displays)::DOUBLE / c.displays > s.rate_pct / 100.0::DOUBLE
GROUP BY ALL
