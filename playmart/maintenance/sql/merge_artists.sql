WITH pool AS (
    FROM dw_artists
    UNION ALL
    SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM staging_songs WHERE artist_id IS NOT NULL
), best_name AS (
    SELECT DISTINCT ON (artist_id) artist_id, name FROM pool WHERE name <> '' GROUP BY ALL ORDER BY count(*) DESC, name
), best_location AS (
    SELECT DISTINCT ON (artist_id) artist_id, location
    FROM pool WHERE location <> '' GROUP BY ALL ORDER BY count(*) DESC, location
), best_point AS (
    SELECT DISTINCT ON (artist_id) artist_id, latitude, longitude
    FROM pool WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, latitude, longitude
)
SELECT artist_id, name, location, latitude, longitude, variants
FROM (SELECT artist_id, count(*) AS variants FROM (SELECT DISTINCT * FROM pool) GROUP BY ALL)
LEFT JOIN best_name USING (artist_id)
LEFT JOIN best_location USING (artist_id)
LEFT JOIN best_point USING (artist_id)
