SELECT (row_number() OVER (ORDER BY plays DESC, song_id))::INT AS rank, song_id,
    (SELECT min(title) FROM dw_songs s WHERE s.song_id = p.song_id) AS title, artist_id,
    (SELECT min(name) FROM dw_artists a WHERE a.artist_id = p.artist_id) AS artist_name, plays, listeners
FROM (
    SELECT song_id, min(artist_id) AS artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM dw_songplays WHERE song_id IS NOT NULL GROUP BY ALL ORDER BY plays DESC, song_id LIMIT 100
) p
