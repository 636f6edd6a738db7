-- All users ranked by click rows.
SELECT uid, COUNT(*) AS clicks, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, uid) AS rank
FROM ad_events WHERE eventType = 'click' AND uid IS NOT NULL GROUP BY uid
