WITH offers (step, table_name, offered_rows, null_rows) AS (
    SELECT 1, 'songplays', count(*), count(*) FILTER (user_id IS NULL OR session_id IS NULL)
    FROM staging_events e
    JOIN staging_songs s ON (s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
    WHERE page = 'NextSong'
    UNION ALL
    SELECT 2, 'users', count(*), count(*) - count(user_id)
    FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staging_events WHERE page = 'NextSong')
    UNION ALL
    SELECT 3, 'songs', count(*), count(*) - count(song_id)
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs)
    UNION ALL
    SELECT 4, 'artists', count(*), count(*) - count(artist_id)
    FROM (SELECT DISTINCT COLUMNS('^artist_') FROM staging_songs)
    UNION ALL
    SELECT 5, 'time', count(*), count(*) - count(ts) FROM (SELECT DISTINCT ts FROM staging_events)
)
SELECT table_name,
    CASE WHEN step = first_failure THEN 'failed' WHEN step > first_failure THEN 'skipped' ELSE 'ok' END AS status,
    offered_rows, null_rows, if(status = 'ok', offered_rows, 0) AS stored_rows
FROM (SELECT *, min(step) FILTER (null_rows > 0) OVER () AS first_failure FROM offers)
