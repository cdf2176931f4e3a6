WITH points AS (
    SELECT DISTINCT ON (artist_id) artist_id, latitude, longitude
    FROM dw_artists WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 ORDER BY latitude, longitude
)
SELECT (floor(latitude / 5) * 5)::INT AS cell_lat, (floor(longitude / 5) * 5)::INT AS cell_lon,
    count(*) AS plays, count(DISTINCT artist_id) AS artists, count(DISTINCT user_id) AS listeners
FROM dw_songplays LEFT JOIN points USING (artist_id)
GROUP BY ALL
