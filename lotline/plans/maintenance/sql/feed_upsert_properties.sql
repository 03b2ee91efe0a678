-- uses: feed_refresh_diff
SELECT
    property_id, id, address, year_built, city, state, zip_code, property_type, bedrooms,
    bathrooms, sqft_total, sqft_basement, parking, created_at, updated_at, outcome
FROM (
    SELECT *, 'unchanged' AS outcome
    FROM stored_properties
    ANTI JOIN (FROM feed_refresh_diff WHERE difference = 'changed') USING (property_id)
    UNION ALL
    SELECT new.* REPLACE (old.id AS id, old.created_at AS created_at), 'updated'
    FROM load_properties AS new
    JOIN stored_properties AS old USING (property_id)
    SEMI JOIN feed_refresh_diff USING (property_id)
    UNION ALL
    SELECT
        * REPLACE (
            (SELECT greatest(max(id), 0) FROM stored_properties) + row_number() OVER (ORDER BY id)
            AS id
        ),
        'inserted'
    FROM load_properties
    ANTI JOIN stored_properties USING (property_id)
)
