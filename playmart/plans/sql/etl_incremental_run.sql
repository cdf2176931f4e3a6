WITH offers (step, table_name, rows_before, offered_rows, null_rows) AS (
    SELECT 1, 'songplays', (SELECT count(*) FROM dw_songplays), count(*),
        count(*) FILTER (user_id IS NULL OR session_id IS NULL)
    FROM staging_events e
    JOIN staging_songs s ON (s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
    ANTI JOIN dw_songplays p ON (p.start_time = e.ts AND p.user_id = e.user_id AND p.session_id = e.session_id)
    WHERE page = 'NextSong'
    UNION ALL
    SELECT 2, 'users', (SELECT count(*) FROM dw_users), count(*), count(*) - count(user_id)
    FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staging_events WHERE page = 'NextSong')
    WHERE user_id NOT IN (SELECT user_id FROM dw_users)
    UNION ALL
    SELECT 3, 'songs', (SELECT count(*) FROM dw_songs), count(*), count(*) - count(song_id)
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs)
    WHERE song_id NOT IN (SELECT song_id FROM dw_songs)
    UNION ALL
    SELECT 4, 'artists', (SELECT count(*) FROM dw_artists), count(*), count(*) - count(artist_id)
    FROM (SELECT DISTINCT COLUMNS('^artist_') FROM staging_songs)
    WHERE artist_id NOT IN (SELECT artist_id FROM dw_artists)
    UNION ALL
    SELECT 5, 'time', (SELECT count(*) FROM dw_time), count(*), count(*) - count(ts)
    FROM (SELECT DISTINCT ts FROM staging_events)
    WHERE ts NOT IN (SELECT start_time FROM dw_time)
)
SELECT table_name,
    CASE WHEN step = first_failure THEN 'failed' WHEN step > first_failure THEN 'skipped' ELSE 'ok' END AS status,
    rows_before, if(status = 'ok', offered_rows, 0) AS rows_added, rows_before + rows_added AS rows_after
FROM (SELECT *, min(step) FILTER (null_rows > 0) OVER () AS first_failure FROM offers)
