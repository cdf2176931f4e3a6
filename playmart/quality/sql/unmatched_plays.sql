SELECT song, artist, length,
    CASE
        WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'null_key'
        WHEN EXISTS (FROM staging_songs WHERE title = song AND artist_name = artist) THEN 'length'
        WHEN EXISTS (FROM staging_songs WHERE artist_name = artist) THEN 'title'
        ELSE 'artist'
    END AS reason,
    plays
FROM (SELECT song, artist, length, count(*) AS plays FROM staging_events WHERE page = 'NextSong' GROUP BY ALL) e
ANTI JOIN staging_songs s ON (s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
