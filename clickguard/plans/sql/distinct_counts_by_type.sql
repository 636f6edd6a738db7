-- Distinct impressions, addresses and users among clicks and displays (null counts once).
SELECT t.event_type, COUNT(e.seq) AS rows,
       COALESCE(COUNT(DISTINCT e.impressionId) + MAX(CASE WHEN e.impressionId IS NULL THEN 1 ELSE 0 END), 0) AS impressions,
       COALESCE(COUNT(DISTINCT e.ip) + MAX(CASE WHEN e.ip IS NULL THEN 1 ELSE 0 END), 0) AS ips,
       COALESCE(COUNT(DISTINCT e.uid) + MAX(CASE WHEN e.uid IS NULL THEN 1 ELSE 0 END), 0) AS uids
FROM (VALUES ('click'), ('display')) t(event_type)
LEFT JOIN ad_events e ON e.eventType = t.event_type
GROUP BY t.event_type
