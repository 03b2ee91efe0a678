SELECT property_id, address, city, state
FROM stored_properties
WHERE coalesce(address, '') = '' OR city IS NULL OR state IS NULL
