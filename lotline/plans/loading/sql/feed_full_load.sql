-- uses: feed_database_load
SELECT table_name, records FROM feed_database_load
UNION ALL SELECT 'total', count(*) FROM loaded_rows
