-- Whole-period click rows over display rows per user.
WITH rates AS (
    SELECT uid, COUNT(*) FILTER (WHERE eventType = 'display') AS displays, COUNT(*) FILTER (WHERE eventType = 'click') AS clicks,
           (COUNT(*) FILTER (WHERE eventType = 'click'))::DOUBLE / COUNT(*) FILTER (WHERE eventType = 'display') AS rate
    FROM ad_events WHERE uid IS NOT NULL GROUP BY uid HAVING COUNT(*) FILTER (WHERE eventType = 'display') > 0)
SELECT * FROM rates
