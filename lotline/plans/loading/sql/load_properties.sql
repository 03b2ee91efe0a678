-- uses: typed_records
SELECT
    row_number() OVER (ORDER BY source_row) AS id,
    property_id, address, year_built, city, state, zip_code, property_type, bedrooms, bathrooms,
    sqft_total, sqft_basement, parking,
    NULL::VARCHAR AS pool, NULL::VARCHAR AS commercial, NULL::VARCHAR AS flood_zone,
    false AS highway_nearby, false AS train_nearby,
    NULL::VARCHAR AS occupancy, NULL::VARCHAR AS source,
    TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM typed_records
WHERE source_row IN (SELECT min(source_row) FROM typed_records GROUP BY property_id)
