-- Events of users not on the block list (exact match; null uids kept).
SELECT * FROM ad_events e
WHERE NOT EXISTS (SELECT 1 FROM blocked_uids b WHERE b.uid = e.uid)
