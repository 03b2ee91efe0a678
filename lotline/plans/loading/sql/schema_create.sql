SELECT
    replace(table_name, 'stored_', '') AS table_name,
    ordinal_position AS position,
    column_name,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    0::BIGINT AS table_rows
FROM information_schema.columns
WHERE starts_with(columns.table_name, 'stored_')
