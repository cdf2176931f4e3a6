WITH RECURSIVE pool AS (
    SELECT artist_id, nullif(lower(trim(name, ' ')), '') AS name
    FROM (SELECT artist_id, name FROM dw_artists UNION SELECT artist_id, artist_name FROM staging_songs)
    WHERE artist_id IS NOT NULL
), connected (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM pool
    UNION
    SELECT c.artist_id, b.artist_id FROM connected c JOIN pool a ON a.artist_id = c.other_id JOIN pool b USING (name)
)
SELECT artist_id, min(other_id) AS group_id, count(*) AS group_size FROM connected GROUP BY ALL
