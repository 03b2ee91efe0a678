-- uses: load_properties
WITH compared AS (
    SELECT
        property_id,
        CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' END AS one_sided,
        concat_ws(
            ',',
            CASE WHEN old.address IS DISTINCT FROM new.address THEN 'address' END,
            CASE WHEN old.year_built IS DISTINCT FROM new.year_built THEN 'year_built' END,
            CASE WHEN old.city IS DISTINCT FROM new.city THEN 'city' END,
            CASE WHEN old.state IS DISTINCT FROM new.state THEN 'state' END,
            CASE WHEN old.zip_code IS DISTINCT FROM new.zip_code THEN 'zip_code' END,
            CASE WHEN old.property_type IS DISTINCT FROM new.property_type THEN 'property_type' END,
            CASE WHEN old.bedrooms IS DISTINCT FROM new.bedrooms THEN 'bedrooms' END,
            CASE WHEN old.bathrooms IS DISTINCT FROM new.bathrooms THEN 'bathrooms' END,
            CASE WHEN old.sqft_total IS DISTINCT FROM new.sqft_total THEN 'sqft_total' END,
            CASE WHEN old.sqft_basement IS DISTINCT FROM new.sqft_basement THEN 'sqft_basement' END,
            CASE WHEN old.parking IS DISTINCT FROM new.parking THEN 'parking' END
        ) AS differing
    FROM stored_properties AS old
    FULL JOIN load_properties AS new USING (property_id)
)
SELECT
    property_id,
    coalesce(one_sided, 'changed') AS difference,
    CASE WHEN one_sided IS NULL THEN differing END AS changed_columns
FROM compared
WHERE one_sided IS NOT NULL OR differing <> ''
