-- Click rows with the chosen columns.
SELECT seq, uid, timestamp, ip, impressionId FROM ad_events WHERE eventType = 'click'
