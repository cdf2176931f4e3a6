WITH places AS (
    SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners,
        count(*) FILTER (level = 'paid') / count(*) AS paid_share
    FROM dw_songplays GROUP BY ALL
), leaders AS (
    SELECT DISTINCT ON (location) location, artist_id
    FROM dw_songplays WHERE artist_id IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, artist_id
)
SELECT places.*, l.artist_id AS top_artist_id,
    (SELECT min(name) FROM dw_artists a WHERE a.artist_id = l.artist_id) AS top_artist_name
FROM places LEFT JOIN leaders l ON l.location IS NOT DISTINCT FROM places.location
