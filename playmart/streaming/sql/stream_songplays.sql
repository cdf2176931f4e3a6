SELECT DISTINCT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM staging_events e
JOIN staging_songs s ON (s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
ANTI JOIN dw_songplays p ON (p.start_time = e.ts AND p.user_id = e.user_id AND p.session_id = e.session_id)
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
