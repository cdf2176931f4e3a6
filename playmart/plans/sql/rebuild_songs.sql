WITH staged AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs
)
SELECT * FROM staged WHERE song_id IS NOT NULL
