-- One entry for each listed user or heavy clicker.
WITH clicks AS (
    SELECT uid, COUNT(*) AS clicks FROM ad_events WHERE eventType = 'click' AND uid IS NOT NULL GROUP BY uid),
entries AS (
    SELECT uid, listed_at, reason, TRUE AS listed FROM blocked_uids
    UNION ALL SELECT uid, NULL, 'heavy clicker', FALSE FROM clicks WHERE clicks >= 40)
SELECT e.uid, COALESCE(MAX(c.clicks), 0) AS clicks, MIN(e.listed_at) AS first_listed_at,
       COALESCE(LIST(DISTINCT e.reason ORDER BY e.reason) FILTER (WHERE e.reason IS NOT NULL), []) AS reasons,
       NOT BOOL_OR(e.listed) AS is_new
FROM entries e LEFT JOIN clicks c ON c.uid = e.uid
GROUP BY e.uid
