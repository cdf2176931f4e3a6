WITH weeks AS (
    SELECT date_trunc('week', epoch_ms(start_time))::DATE AS week_start, artist_id,
        count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM dw_songplays WHERE start_time IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY listeners DESC, plays DESC, artist_id))::INT AS rank
    FROM weeks
)
SELECT r.week_start, r.rank, r.artist_id, r.listeners, r.plays, earlier.rank AS previous_rank
FROM ranked r LEFT JOIN ranked earlier ON (earlier.artist_id = r.artist_id AND earlier.week_start = r.week_start - 7)
WHERE r.rank <= 20
