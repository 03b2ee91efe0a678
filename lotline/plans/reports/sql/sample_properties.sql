SELECT
    property_id, address[:40] AS address, city, state, property_type,
    year_built, bedrooms, bathrooms, sqft_total
FROM stored_properties
ORDER BY id
LIMIT 5
