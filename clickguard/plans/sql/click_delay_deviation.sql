WITH shown AS (
  SELECT impressionId, min("timestamp") AS t FROM ad_events
  WHERE eventType = 'display' AND "timestamp" IS NOT NULL GROUP BY impressionId
), delays AS (
  SELECT c.ip, c.uid, c."timestamp" - s.t AS delay FROM ad_events c JOIN shown s USING (impressionId)
  WHERE c.eventType = 'click' AND c."timestamp" IS NOT NULL
), keyed AS (
  SELECT 'ip' AS key_type, ip AS key, delay FROM delays WHERE ip IS NOT NULL
  UNION ALL SELECT 'uid', uid, delay FROM delays WHERE uid IS NOT NULL
), keys AS (
  SELECT key_type, key, count(*) AS clicks, quantile_disc(delay, 0.5) AS median_delay_s FROM keyed GROUP BY ALL
), everyone AS (
  SELECT key_type, delay, sum(count(*)) OVER (PARTITION BY key_type ORDER BY delay) AS up_to,
         sum(count(*)) OVER (PARTITION BY key_type) AS total
  FROM keyed GROUP BY key_type, delay
), own AS (
  SELECT key_type, key, delay, count(*) AS n FROM keyed GROUP BY ALL
), grid AS (  -- every key at every delay that anyone has
  SELECT k.key_type, k.key, k.clicks, k.median_delay_s, e.up_to, e.total,
         sum(coalesce(o.n, 0)) OVER (PARTITION BY k.key_type, k.key ORDER BY e.delay) AS own_up_to
  FROM keys k JOIN everyone e USING (key_type)
  LEFT JOIN own o ON o.key_type = k.key_type AND o.key = k.key AND o.delay = e.delay
)
SELECT key_type, key, clicks, median_delay_s,
       max(CASE WHEN total > clicks THEN abs(own_up_to / clicks - (up_to - own_up_to) / (total - clicks)) END) AS distance
FROM grid GROUP BY ALL
