WITH cells AS (
    SELECT 'staging_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_songs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_songs) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT c.table_name, c.column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(DISTINCT if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS distinct_count,
    if(data_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_count,
    if(data_type = 'VARCHAR', max(strlen(cell))::INT, NULL) AS max_bytes
FROM information_schema.columns c
LEFT JOIN cells ON (cells.table_name = c.table_name AND cells.column_name = c.column_name)
WHERE c.table_name IN ('staging_events', 'staging_songs')
GROUP BY c.table_name, c.column_name, data_type
