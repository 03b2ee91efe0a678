WITH cells AS (
    SELECT 'properties' AS table_name, id, name, value
    FROM (
        UNPIVOT stored_properties ON property_id, city, state, zip_code, property_type, parking,
            pool, commercial, flood_zone, occupancy, source
    )
    UNION ALL SELECT 'hoa_details', id, name, value
    FROM (UNPIVOT stored_hoa_details ON property_id, frequency, hoa_flag)
    UNION ALL SELECT 'rehab_estimates', id, name, value
    FROM (UNPIVOT stored_rehab_estimates ON property_id, COLUMNS('_needed$'))
    UNION ALL SELECT 'valuations', id, name, value
    FROM (UNPIVOT stored_valuations ON property_id, valuation_type, source)
)
SELECT
    table_name, id, name AS column_name,
    CASE
        WHEN name IN ('property_id', 'city', 'state') THEN 255
        WHEN name IN ('property_type', 'parking', 'occupancy', 'source', 'valuation_type') THEN 100
        WHEN name = 'zip_code' THEN 10
        ELSE 50
    END AS max_length,
    length(value)::INTEGER AS actual_length
FROM cells
WHERE actual_length > max_length
