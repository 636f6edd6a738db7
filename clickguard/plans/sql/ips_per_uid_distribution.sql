-- How many users clicked from exactly n distinct addresses.
SELECT n, COUNT(*) AS n_keys FROM (
    SELECT uid, COUNT(DISTINCT ip) AS n FROM ad_events WHERE eventType = 'click' AND uid IS NOT NULL GROUP BY uid)
GROUP BY n
