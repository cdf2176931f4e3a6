WITH sizes (table_name, rows_before, rows_rebuilt) AS (
    SELECT 'staging_events', count(*), 0 FROM staging_events
    UNION ALL SELECT 'staging_songs', count(*), NULL FROM staging_songs
    UNION ALL SELECT 'songplays', count(*), (
        SELECT count(*)
        FROM staging_events JOIN staging_songs ON (title = song AND artist_name = artist AND duration = length)
        WHERE page = 'NextSong' AND user_id IS NOT NULL AND session_id IS NOT NULL
    ) FROM dw_songplays
    UNION ALL SELECT 'users', count(*), (
        SELECT count(DISTINCT (user_id, first_name, last_name, gender, level))
        FROM staging_events WHERE page = 'NextSong' AND user_id IS NOT NULL
    ) FROM dw_users
    UNION ALL SELECT 'songs', count(*), NULL FROM dw_songs
    UNION ALL SELECT 'artists', count(*), NULL FROM dw_artists
    UNION ALL SELECT 'time', count(*), NULL FROM dw_time
)
SELECT table_name, table_name <> 'staging_events' AS present, rows_before,
    coalesce(rows_rebuilt, rows_before) AS rows_visible, rows_visible AS rows_in_files
FROM sizes
