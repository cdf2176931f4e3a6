SELECT grouping(play_month, level, decade)::INT AS rolled_up, play_month, level, decade,
    count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT *, date_trunc('month', epoch_ms(start_time))::DATE AS play_month FROM dw_songplays)
LEFT JOIN (SELECT song_id, max(year) // 10 * 10 AS decade FROM dw_songs WHERE year > 0 GROUP BY ALL) USING (song_id)
GROUP BY CUBE (play_month, level, decade)
HAVING plays > 0
