-- uses: current_prices, current_estimates
WITH rentals AS (
    SELECT
        state, property_id, list_price,
        expected_rent AS monthly_rent,
        coalesce(dues * CASE frequency WHEN 'Annual' THEN 1 WHEN 'Quarterly' THEN 4 ELSE 12 END, 0)
            ::DECIMAL(12, 2) AS annual_dues,
        coalesce(estimate_amount, 0) AS rehab_cost,
        ((12 * monthly_rent - annual_dues) * 100)::BIGINT AS income,
        ((list_price + rehab_cost) * 100)::BIGINT AS outlay,
        (sign(income) * ((20000 * abs(income) + outlay) // (2 * outlay)) * 0.01)::DECIMAL(18, 2)
            AS net_yield_pct
    FROM current_prices
    LEFT JOIN current_estimates USING (property_id)
    LEFT JOIN (
        FROM stored_hoa_details WHERE dues > 0 QUALIFY id = max(id) OVER (PARTITION BY property_id)
    ) USING (property_id)
    WHERE length(state) > 0 AND list_price > 50000 AND expected_rent > 500
)
SELECT
    state,
    (row_number() OVER (PARTITION BY state ORDER BY net_yield_pct DESC, property_id))::INTEGER
        AS state_rank,
    * EXCLUDE (state, income, outlay)
FROM rentals
QUALIFY state_rank <= 10
