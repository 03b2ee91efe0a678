-- uses: check_child_keys
SELECT subject || ' records without properties' AS check_type, count(id) AS violation_count
FROM (VALUES ('hoa_details', 'HOA'), ('rehab_estimates', 'Rehab'), ('valuations', 'Valuation'))
    AS subjects (table_name, subject)
LEFT JOIN check_child_keys USING (table_name)
GROUP BY subject
UNION ALL
SELECT 'Properties with missing address', count(*) FILTER (coalesce(address, '') = '')
FROM stored_properties
