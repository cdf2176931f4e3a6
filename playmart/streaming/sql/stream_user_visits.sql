WITH marked AS (
    SELECT user_id, ts, page, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS is_new
    FROM staging_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS row_count,
    count(*) FILTER (page = 'NextSong') AS plays
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
GROUP BY user_id, visit
