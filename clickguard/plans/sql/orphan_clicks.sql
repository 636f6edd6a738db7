-- Clicks referring to no displayed impression.
SELECT seq, uid, ip, impressionId FROM ad_events c
WHERE eventType = 'click' AND NOT EXISTS (SELECT 1 FROM ad_events d WHERE d.eventType = 'display' AND d.impressionId = c.impressionId)
