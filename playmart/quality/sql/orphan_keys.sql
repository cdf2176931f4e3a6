WITH orphans (dimension, key_value, songplay_id) AS (
    SELECT 'dw_users', user_id::VARCHAR, songplay_id FROM dw_songplays ANTI JOIN dw_users USING (user_id)
    UNION ALL
    SELECT 'dw_songs', song_id::VARCHAR, songplay_id FROM dw_songplays ANTI JOIN dw_songs USING (song_id)
    UNION ALL
    SELECT 'dw_artists', artist_id::VARCHAR, songplay_id FROM dw_songplays ANTI JOIN dw_artists USING (artist_id)
    UNION ALL
    SELECT 'dw_time', start_time::VARCHAR, songplay_id FROM dw_songplays ANTI JOIN dw_time USING (start_time)
)
SELECT dimension, key_value, count(*) AS plays, min(songplay_id) AS first_songplay_id
FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
