WITH listens AS (
    SELECT epoch_ms(time_bucket(INTERVAL 6 HOUR, epoch_ms(ts))) - unnest([0, 1, 2, 3]) * 21600000 AS window_start,
        artist, song, user_id
    FROM staging_events WHERE page = 'NextSong'
), counts AS (
    SELECT window_start, artist, song, count(DISTINCT user_id) AS listeners
    FROM listens WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY listeners DESC, artist, song))::INT AS rank,
    artist, song, listeners
FROM counts QUALIFY rank <= 5
