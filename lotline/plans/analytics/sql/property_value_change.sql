-- uses: daily_values
SELECT
    property_id,
    valuation_type,
    count(*) AS dates_valued,
    min(valuation_date) AS first_date,
    arg_min(amount, valuation_date) AS first_amount,
    max(valuation_date) AS last_date,
    arg_max(amount, valuation_date) AS last_amount,
    last_amount / first_amount AS growth_ratio,
    max(amount - lowest_from_here)::DECIMAL(12, 2) AS deepest_fall
FROM (
    SELECT
        *,
        min(amount) OVER (PARTITION BY property_id, valuation_type ORDER BY valuation_date DESC)
            AS lowest_from_here
    FROM daily_values
)
GROUP BY property_id, valuation_type
HAVING count(*) > 1
