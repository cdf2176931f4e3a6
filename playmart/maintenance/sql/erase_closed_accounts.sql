WITH closed AS (
    SELECT DISTINCT user_id FROM staging_events WHERE page = 'CloseAccount' AND user_id IS NOT NULL
), stored AS (
    SELECT 'staging_events' AS table_name, user_id FROM staging_events
    UNION ALL SELECT 'songplays', user_id FROM dw_songplays
    UNION ALL SELECT 'users', user_id FROM dw_users
)
SELECT user_id, table_name, coalesce(rows_erased, 0) AS rows_erased, coalesce(table_rows, 0) AS table_rows
FROM (SELECT user_id, unnest(['staging_events', 'songplays', 'users']) AS table_name FROM closed)
LEFT JOIN (SELECT user_id, table_name, count(*) AS rows_erased FROM stored GROUP BY ALL) USING (user_id, table_name)
LEFT JOIN (
    SELECT table_name, count(*) AS table_rows FROM stored ANTI JOIN closed USING (user_id) GROUP BY ALL
) USING (table_name)
