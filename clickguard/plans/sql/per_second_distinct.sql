-- Per second: distinct users, addresses and impressions among displays.
SELECT timestamp AS second, COUNT(DISTINCT uid) AS uids, COUNT(DISTINCT ip) AS ips,
       COUNT(DISTINCT impressionId) AS impressions
FROM ad_events WHERE eventType = 'display' AND timestamp IS NOT NULL GROUP BY timestamp
