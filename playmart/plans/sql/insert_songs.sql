WITH staged AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs
), offered AS (
    FROM staged WHERE song_id NOT IN (SELECT song_id FROM dw_songs)
)
SELECT * FROM offered WHERE NOT EXISTS (FROM offered WHERE song_id IS NULL)
