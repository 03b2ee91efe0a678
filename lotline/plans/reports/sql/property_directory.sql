SELECT
    id, property_id, address, year_built, city, state, zip_code, property_type, bedrooms,
    bathrooms, sqft_total, sqft_basement, parking
FROM stored_properties
