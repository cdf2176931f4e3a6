WITH favorites AS (
    SELECT DISTINCT ON (user_id) user_id, song_id AS favorite
    FROM dw_songplays WHERE song_id IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, song_id
)
SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions, count(DISTINCT song_id) AS songs,
    count(DISTINCT epoch_ms(start_time)::DATE) AS active_days,
    min(start_time) AS first_play, max(start_time) AS last_play,
    coalesce(sum(duration), 0) AS song_seconds, min(favorite) AS favorite_song_id
FROM dw_songplays
LEFT JOIN (SELECT song_id, min(duration) AS duration FROM dw_songs GROUP BY ALL) USING (song_id)
LEFT JOIN favorites USING (user_id)
GROUP BY ALL
