WITH plays AS (
    SELECT DISTINCT user_id, session_id, ts, length
    FROM staging_events WHERE page = 'NextSong' AND ts IS NOT NULL AND length BETWEEN 1 AND 86400
), timeline AS (
    SELECT *, (sum(step) OVER (ORDER BY ts))::BIGINT AS running
    FROM (SELECT ts, 1 AS step FROM plays UNION ALL SELECT ts + floor(length)::BIGINT * 1000, -1 FROM plays)
)
SELECT epoch_ms(ts)::DATE AS play_date, count(*) AS plays, max(running) AS peak,
    first(ts ORDER BY running DESC, ts) AS peak_ts
FROM timeline WHERE step = 1 GROUP BY ALL
