-- uses: load_audit, property_summary
SELECT table_name AS name, records AS row_count FROM load_audit WHERE table_name <> 'total'
UNION ALL SELECT 'property_summary', count(*) FROM property_summary
