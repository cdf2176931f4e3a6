SELECT songplay_id, epoch_ms(start_time)::DATE AS play_date, start_time, user_id,
    (SELECT min(gender) FROM dw_users u WHERE u.user_id = p.user_id) AS gender, level, song_id,
    (SELECT min(title) FROM dw_songs s WHERE s.song_id = p.song_id) AS title,
    (SELECT min(duration) FROM dw_songs s WHERE s.song_id = p.song_id) AS duration, artist_id,
    (SELECT min(name) FROM dw_artists a WHERE a.artist_id = p.artist_id) AS artist_name
FROM dw_songplays p
