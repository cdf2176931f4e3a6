SELECT replace(table_name, 'dw_', '') AS table_name, column_name, ordinal_position::INT AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
    is_key OR (c.table_name = 'dw_songplays' AND column_name IN ('user_id', 'session_id')) AS required,
    is_key AS primary_key, 0::BIGINT AS row_count
FROM (SELECT *, starts_with(table_name, 'dw_') AND ordinal_position = 1 AS is_key FROM information_schema.columns) c
WHERE (starts_with(c.table_name, 'dw_') OR starts_with(c.table_name, 'staging_')) AND column_name <> 'load_date'
