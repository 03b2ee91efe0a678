-- Each property with its prices, once per pairing of its distinct dues and estimates.
-- A property with very many of either is cut into a grid, dues along one side and estimates along
-- the other, and each cell of the grid is joined in a task of its own.
WITH dues AS (
    SELECT DISTINCT property_id, dues AS hoa_dues, frequency AS hoa_frequency
    FROM {hoa_details}
),
estimates AS (
    SELECT DISTINCT property_id, estimate_amount AS rehab_estimate, scope AS rehab_scope
    FROM {rehab_estimates}
),
grids AS (
    SELECT
        property_id,
        least(1 + count_if(is_dues) DIV {versions_per_slice}, {tasks}) AS width,
        least(1 + count_if(NOT is_dues) DIV {versions_per_slice}, {tasks}) AS height
    FROM (
        SELECT property_id, true AS is_dues FROM dues
        UNION ALL
        SELECT property_id, false FROM estimates)
    GROUP BY property_id
    HAVING width * height > 1
),
cells AS (
    -- The cells are spread by hand, since a broadcast join would leave them all in one task.
    SELECT /*+ REPARTITION({tasks}, property_id, across, down) */ *
    FROM {priced} LEFT JOIN grids USING (property_id)
    LATERAL VIEW explode(sequence(0L, coalesce(width, 1) - 1)) sideways AS across
    LATERAL VIEW explode(sequence(0L, coalesce(height, 1) - 1)) downwards AS down
),
placed_dues AS (
    SELECT
        property_id, hoa_dues, hoa_frequency, true AS has_dues,
        pmod(xxhash64(hoa_dues, hoa_frequency), coalesce(width, 1)) AS across,
        explode(sequence(0L, coalesce(height, 1) - 1)) AS down
    FROM dues LEFT JOIN grids USING (property_id)
),
placed_estimates AS (
    SELECT
        property_id, rehab_estimate, rehab_scope, true AS has_estimate,
        pmod(xxhash64(rehab_estimate, rehab_scope), coalesce(height, 1)) AS down,
        explode(sequence(0L, coalesce(width, 1) - 1)) AS across
    FROM estimates LEFT JOIN grids USING (property_id)
)
SELECT
    property_id, address, city, state, zip_code, property_type,
    year_built, bedrooms, bathrooms, sqft_total,
    {price_names},
    hoa_dues, hoa_frequency, rehab_estimate, rehab_scope, created_at
FROM cells
LEFT JOIN placed_dues USING (property_id, across, down)
LEFT JOIN placed_estimates USING (property_id, across, down)
-- A side that is cut has rows, so a slice that happens to be empty must not show as nulls.
WHERE (has_dues OR coalesce(width, 1) = 1) AND (has_estimate OR coalesce(height, 1) = 1)
