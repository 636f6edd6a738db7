-- Alert id of every click record: the address without dots, as a decimal long.
SELECT seq, ip,
       CASE WHEN regexp_full_match(replace(ip, '.', ''), '[0-9]+')
            THEN TRY_CAST(replace(ip, '.', '') AS BIGINT) END AS alert_id
FROM ad_events
WHERE topic = 'clicks'
