-- Clicks whose impression was displayed.
SELECT seq, uid, impressionId FROM ad_events c
WHERE eventType = 'click' AND EXISTS (SELECT 1 FROM ad_events d WHERE d.eventType = 'display' AND d.impressionId = c.impressionId)
