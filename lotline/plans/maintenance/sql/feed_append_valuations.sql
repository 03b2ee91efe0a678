-- uses: load_valuations
SELECT
    valuation_type,
    count(*) FILTER (NOT added) AS kept_rows,
    count(*) FILTER (added) AS added_rows,
    count(DISTINCT property_id) AS distinct_properties,
    sum(estimated_value)::DECIMAL(22, 2) AS total_value
FROM (
    SELECT *, false AS added
    FROM stored_valuations
    WHERE valuation_date IS DISTINCT FROM DATE '2025-01-01'
    UNION ALL
    SELECT *, true FROM load_valuations
)
GROUP BY ALL
