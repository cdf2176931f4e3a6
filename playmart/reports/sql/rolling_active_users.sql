WITH active AS (
    SELECT DISTINCT user_id, epoch_ms(start_time)::DATE AS day FROM dw_songplays WHERE start_time IS NOT NULL
)
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > play_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS play_date FROM active) JOIN active ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
