SELECT epoch_ms(date_trunc('hour', epoch_ms(ts))) AS hour_start, level,
    count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (
    SELECT DISTINCT user_id, session_id, ts, level
    FROM staging_events WHERE page = 'NextSong' AND load_date - epoch_ms(ts)::DATE <= 3
)
GROUP BY ALL
