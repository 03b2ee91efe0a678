-- uses: table_names, check_child_keys
SELECT
    table_name,
    count(id) AS records,
    count(id) - count(DISTINCT id) AS bad_ids,
    count(id) FILTER (problem IS NOT NULL OR table_name = 'properties' AND same_key > 1) AS bad_keys
FROM table_names
LEFT JOIN (
    SELECT table_name, id, count(*) OVER (PARTITION BY table_name, property_id) AS same_key
    FROM stored_rows
) USING (table_name)
LEFT JOIN check_child_keys USING (table_name, id)
GROUP BY table_name
