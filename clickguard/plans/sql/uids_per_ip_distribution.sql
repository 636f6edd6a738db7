-- How many addresses showed ads to exactly n distinct users.
SELECT n, COUNT(*) AS n_keys FROM (
    SELECT ip, COUNT(DISTINCT uid) AS n FROM ad_events WHERE eventType = 'display' AND ip IS NOT NULL GROUP BY ip)
GROUP BY n
