-- Each display paired with each click of its user in the same 5 s window.
WITH e AS (
    SELECT *, timestamp - ((timestamp % 5) + 5) % 5 AS window_start FROM ad_events
    WHERE uid IS NOT NULL AND timestamp IS NOT NULL)
SELECT d.uid, d.window_start, d.seq AS display_seq, d.impressionId AS display_impressionId,
       c.seq AS click_seq, c.impressionId AS click_impressionId
FROM (SELECT * FROM e WHERE topic = 'displays') d
LEFT JOIN (SELECT * FROM e WHERE topic = 'clicks') c ON c.uid = d.uid AND c.window_start = d.window_start
