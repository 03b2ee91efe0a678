WITH winners AS (
    SELECT zip_code, city, state, count(*) AS votes
    FROM stored_properties
    WHERE trim(zip_code, ' ') <> '' AND trim(city, ' ') <> '' AND trim(state, ' ') <> ''
    GROUP BY zip_code, city, state
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY votes DESC, city, state) = 1
)
SELECT
    property_id,
    zip_code,
    if(trim(own.city, ' ') <> '', own.city, winners.city) AS city,
    if(trim(own.state, ' ') <> '', own.state, winners.state) AS state,
    coalesce(votes, 0) AS votes
FROM stored_properties AS own
LEFT JOIN winners USING (zip_code)
WHERE (trim(own.city, ' ') <> '' AND trim(own.state, ' ') <> '') IS NOT TRUE
