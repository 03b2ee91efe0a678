-- uses: table_names, stored_rows
SELECT table_name, count(id) AS records
FROM table_names
LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'total', count(*) FROM stored_rows
