WITH staged AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs
), offered AS (
    FROM staged WHERE artist_id NOT IN (SELECT artist_id FROM dw_artists)
)
SELECT * FROM offered WHERE NOT EXISTS (FROM offered WHERE artist_id IS NULL)
