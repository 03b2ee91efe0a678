SELECT property_id, property_type, sqft_total
FROM stored_properties
ORDER BY sqft_total DESC NULLS LAST, property_id
LIMIT 10
