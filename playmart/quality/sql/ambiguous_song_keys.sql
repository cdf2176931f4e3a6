WITH repeated AS (
    SELECT title, artist_name, duration, count(*) AS song_rows, count(DISTINCT song_id) AS song_ids
    FROM staging_songs WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
    GROUP BY ALL HAVING song_rows > 1
), played AS (
    SELECT *, (
        SELECT count(*) FROM staging_events
        WHERE page = 'NextSong' AND song = title AND artist = artist_name AND length = duration
    ) AS plays
    FROM repeated
)
SELECT *, plays * (song_rows - 1) AS extra_rows FROM played
