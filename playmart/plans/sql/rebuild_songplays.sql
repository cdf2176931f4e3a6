SELECT row_number() OVER (
        ORDER BY ts NULLS FIRST, user_id, session_id, song_id NULLS FIRST, artist_id NULLS FIRST,
            level NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST
    ) - 1 AS songplay_id,
    ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM staging_events e
JOIN staging_songs s ON (s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
WHERE page = 'NextSong' AND user_id IS NOT NULL AND session_id IS NOT NULL
