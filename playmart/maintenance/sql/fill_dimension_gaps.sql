WITH gaps (table_name, rows_added, rows_before) AS (
    SELECT 'users', count(user_id), (SELECT count(*) FROM dw_users)
    FROM (SELECT DISTINCT user_id FROM dw_songplays ANTI JOIN dw_users USING (user_id))
    LEFT JOIN (
        SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staging_events WHERE page = 'NextSong'
    ) USING (user_id)
    UNION ALL
    SELECT 'songs', count(song_id), (SELECT count(*) FROM dw_songs)
    FROM (SELECT DISTINCT song_id FROM dw_songplays ANTI JOIN dw_songs USING (song_id))
    LEFT JOIN (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs) USING (song_id)
    UNION ALL
    SELECT 'artists', count(artist_id), (SELECT count(*) FROM dw_artists)
    FROM (SELECT DISTINCT artist_id FROM dw_songplays ANTI JOIN dw_artists USING (artist_id))
    LEFT JOIN (SELECT DISTINCT COLUMNS('^artist_') FROM staging_songs) USING (artist_id)
    UNION ALL
    SELECT 'time', count(DISTINCT start_time), (SELECT count(*) FROM dw_time)
    FROM dw_songplays ANTI JOIN dw_time USING (start_time)
)
SELECT table_name, rows_added, rows_before + rows_added AS rows_after FROM gaps
