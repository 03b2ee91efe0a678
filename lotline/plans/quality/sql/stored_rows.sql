-- The rows of all four stored tables.
SELECT 'properties' AS table_name, id, property_id, NULL AS amount, created_at
FROM stored_properties
UNION ALL
SELECT 'hoa_details', id, property_id, dues, created_at FROM stored_hoa_details
UNION ALL
SELECT 'rehab_estimates', id, property_id, estimate_amount, created_at FROM stored_rehab_estimates
UNION ALL
SELECT 'valuations', id, property_id, estimated_value, created_at FROM stored_valuations
