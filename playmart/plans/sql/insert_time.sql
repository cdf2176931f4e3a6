WITH offered AS (
    SELECT DISTINCT ts, epoch_ms(ts // 1000 * 1000) AS t
    FROM staging_events WHERE ts NOT IN (SELECT start_time FROM dw_time)
)
SELECT ts AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, week(t)::INT AS week,
    month(t)::INT AS month, year(t)::INT AS year, dayofweek(t)::INT AS weekday
FROM offered WHERE NOT EXISTS (FROM offered WHERE ts IS NULL)
