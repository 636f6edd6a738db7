-- How many users have exactly n click rows with an address.
SELECT n, COUNT(*) AS n_keys FROM (
    SELECT uid, COUNT(ip) AS n FROM ad_events WHERE eventType = 'click' AND uid IS NOT NULL GROUP BY uid)
GROUP BY n
