SELECT
    property_id,
    year_built,
    CASE
        WHEN year_built IS NULL THEN 'Unknown'
        WHEN year_built < 1970 THEN 'Pre-1970s'
        ELSE least(year_built // 10 * 10, 2020) || 's'
    END AS decade
FROM stored_properties
