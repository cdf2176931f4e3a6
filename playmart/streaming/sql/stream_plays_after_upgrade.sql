WITH moments AS (
    SELECT DISTINCT user_id, ts, page FROM staging_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT u.user_id, u.ts AS upgrade_ts, count(p.ts) AS plays, min(p.ts) AS first_play_ts
FROM moments u
LEFT JOIN moments p ON p.page = 'NextSong' AND p.user_id = u.user_id AND p.ts > u.ts AND p.ts <= u.ts + 3600000
WHERE u.page = 'UpgradeDone'
GROUP BY ALL
