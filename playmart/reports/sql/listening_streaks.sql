WITH active AS (
    SELECT DISTINCT user_id, epoch_ms(ts)::DATE AS day
    FROM staging_events WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
), starts AS (
    FROM active QUALIFY day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY user_id ORDER BY day)
), runs AS (
    SELECT s.user_id, s.day AS first_day, count(*) AS length
    FROM active a ASOF JOIN starts s ON (a.user_id = s.user_id AND a.day >= s.day) GROUP BY ALL
)
SELECT user_id, sum(length)::BIGINT AS active_days, count(*) AS streaks, max(length) AS longest_days,
    first(first_day ORDER BY length DESC, first_day) AS longest_start
FROM runs GROUP BY ALL
