-- uses: daily_values
SELECT
    as_of,
    valuation_type,
    count(*) AS property_count,
    sum(amount)::DECIMAL(22, 2) AS total_value,
    count(*) FILTER (as_of - valuation_date > 365) AS stale_count
FROM (
    SELECT *
    FROM (
        SELECT next_quarter::DATE - 1 AS as_of
        FROM generate_series(DATE '2022-04-01', DATE '2025-01-01', INTERVAL 3 MONTH)
            AS quarters (next_quarter)
    )
    JOIN daily_values ON valuation_date <= as_of
    SEMI JOIN stored_properties USING (property_id)
    QUALIFY valuation_date
        = max(valuation_date) OVER (PARTITION BY as_of, property_id, valuation_type)
)
GROUP BY ALL
