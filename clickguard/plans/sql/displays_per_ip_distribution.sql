-- How many addresses have exactly n display rows with a user.
SELECT n, COUNT(*) AS n_keys FROM (
    SELECT ip, COUNT(uid) AS n FROM ad_events WHERE eventType = 'display' AND ip IS NOT NULL GROUP BY ip)
GROUP BY n
