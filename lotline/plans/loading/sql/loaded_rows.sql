-- uses: load_properties, load_hoa_details, load_rehab_estimates, load_valuations
-- The rows that a load writes to all four tables.
SELECT 'properties' AS table_name, id, property_id, NULL AS amount FROM load_properties
UNION ALL SELECT 'hoa_details', id, property_id, dues FROM load_hoa_details
UNION ALL SELECT 'rehab_estimates', id, property_id, estimate_amount FROM load_rehab_estimates
UNION ALL SELECT 'valuations', id, property_id, estimated_value FROM load_valuations
