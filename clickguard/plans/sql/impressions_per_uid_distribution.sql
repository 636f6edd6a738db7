-- How many users were shown exactly n distinct impressions.
SELECT n, COUNT(*) AS n_keys FROM (
    SELECT uid, COUNT(DISTINCT impressionId) AS n FROM ad_events WHERE eventType = 'display' AND uid IS NOT NULL GROUP BY uid)
GROUP BY n
