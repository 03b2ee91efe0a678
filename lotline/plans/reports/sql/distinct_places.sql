SELECT
    count(DISTINCT state) AS states,
    count(DISTINCT city) AS cities,
    count(DISTINCT zip_code) AS zips
FROM stored_properties
