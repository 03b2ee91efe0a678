-- uses: daily_values
SELECT
    property_id,
    valuation_date,
    lag(valuation_date) OVER listing AS previous_date,
    lag(amount) OVER listing AS previous_price,
    amount AS new_price
FROM daily_values
WHERE valuation_type = 'List Price'
WINDOW listing AS (PARTITION BY property_id ORDER BY valuation_date)
QUALIFY new_price * 100 <= previous_price * 95
