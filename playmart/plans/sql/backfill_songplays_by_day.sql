SELECT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
    greatest(e.load_date, s.load_date) AS loaded_on
FROM staging_events e
JOIN staging_songs s ON (s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY ts, user_id, session_id ORDER BY loaded_on) = 1
