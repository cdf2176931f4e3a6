WITH plays AS (
    SELECT user_id, session_id, ts, song, artist, length, min(load_date) AS arrival
    FROM staging_events WHERE page = 'NextSong' GROUP BY ALL
)
SELECT DISTINCT ON (user_id, session_id, ts, song, artist, length)
    user_id, session_id, ts, song, artist, length, song_id,
    if(load_date < arrival, 0, load_date - arrival)::INT AS waited_days
FROM (FROM plays WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN staging_songs
    ON title = song AND artist_name = artist AND duration = length AND song_id IS NOT NULL AND load_date <= arrival + 7
ORDER BY load_date, song_id
