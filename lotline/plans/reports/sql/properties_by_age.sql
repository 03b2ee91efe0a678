SELECT property_id, year_built
FROM stored_properties
ORDER BY year_built DESC NULLS LAST, property_id
