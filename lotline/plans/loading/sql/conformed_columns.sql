SELECT
    source_row, property_title AS property_id, address, city, state, zip AS zip_code,
    property_type, parking, year_built, bed AS bedrooms, bath AS bathrooms, sqft_total,
    sqft_basement
FROM property_feed
