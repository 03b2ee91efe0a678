SELECT
    property_id,
    city || ', ' || state AS location,
    bedrooms || 'bed/' || bathrooms || 'bath' AS bed_bath
FROM stored_properties
