-- Block-listed users removed, then the 25 groups with the most joined displays.
WITH heavy AS (SELECT uid FROM blocked_uids),
kept AS (SELECT * FROM ad_events e WHERE NOT EXISTS (SELECT 1 FROM heavy h WHERE h.uid = e.uid)),
joined AS (
    SELECT d.uid, d.timestamp, c.uid AS uid_clicks
    FROM (SELECT * FROM kept WHERE eventType = 'display') d
    LEFT JOIN (SELECT * FROM kept WHERE eventType = 'click') c ON d.impressionId = c.impressionId),
groups AS (
    SELECT CAST(((timestamp // 60) % 60 + 60) % 60 AS INTEGER) AS minute, uid, COUNT(*) AS displays, COUNT(uid_clicks) AS clicks,
           COUNT(uid_clicks)::DOUBLE / COUNT(*) AS rate
    FROM joined WHERE timestamp IS NOT NULL AND uid IS NOT NULL
    GROUP BY 1, 2)
SELECT * FROM groups ORDER BY displays DESC, minute, uid LIMIT 25
