-- Identical records on the same stream delivered more than once.
SELECT topic, eventType, uid, timestamp, ip, impressionId, COUNT(*) AS copies,
       MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM ad_events GROUP BY ALL HAVING COUNT(*) >= 2
