WITH key_counts (table_name, key_value, row_count, variants) AS (
    SELECT 'dw_songplays', songplay_id::VARCHAR, count(*), count(DISTINCT t) FROM dw_songplays t GROUP BY songplay_id
    UNION ALL
    SELECT 'dw_users', user_id::VARCHAR, count(*), count(DISTINCT t) FROM dw_users t GROUP BY user_id
    UNION ALL
    SELECT 'dw_songs', song_id::VARCHAR, count(*), count(DISTINCT t) FROM dw_songs t GROUP BY song_id
    UNION ALL
    SELECT 'dw_artists', artist_id::VARCHAR, count(*), count(DISTINCT t) FROM dw_artists t GROUP BY artist_id
    UNION ALL
    SELECT 'dw_time', start_time::VARCHAR, count(*), count(DISTINCT t) FROM dw_time t GROUP BY start_time
)
SELECT * FROM key_counts WHERE row_count > 1
