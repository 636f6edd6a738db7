-- Summary statistics of the per-user rate.
WITH rates AS (
    SELECT uid, COUNT(*) FILTER (WHERE eventType = 'display') AS displays, COUNT(*) FILTER (WHERE eventType = 'click') AS clicks,
           (COUNT(*) FILTER (WHERE eventType = 'click'))::DOUBLE / COUNT(*) FILTER (WHERE eventType = 'display') AS rate
    FROM ad_events WHERE uid IS NOT NULL GROUP BY uid HAVING COUNT(*) FILTER (WHERE eventType = 'display') > 0)
SELECT COUNT(rate) AS count, AVG(rate) AS mean, STDDEV_SAMP(rate) AS std, MIN(rate) AS min,
       quantile_cont(rate, 0.25) AS p25, quantile_cont(rate, 0.5) AS p50,
       quantile_cont(rate, 0.75) AS p75, MAX(rate) AS max
FROM rates
