-- Users with at least forty click rows.
SELECT uid, COUNT(*) AS clicks FROM ad_events WHERE eventType = 'click' AND uid IS NOT NULL
GROUP BY uid HAVING COUNT(*) >= 40
