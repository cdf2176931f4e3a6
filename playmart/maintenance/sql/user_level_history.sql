WITH levels AS (
    SELECT user_id, ts, max(level) AS level
    FROM staging_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL
), changes AS (
    FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER w)::INT AS version, level, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY ts)
