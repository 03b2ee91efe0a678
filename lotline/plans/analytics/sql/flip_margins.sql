-- uses: current_prices, current_estimates
SELECT
    property_id, state, list_price,
    coalesce(estimate_amount, 0) AS rehab_cost,
    arv,
    arv - list_price - rehab_cost AS profit,
    profit * 100 / (list_price + rehab_cost) AS return_pct,
    rank() OVER (PARTITION BY state ORDER BY profit DESC) AS state_rank
FROM current_prices
LEFT JOIN current_estimates USING (property_id)
WHERE list_price IS NOT NULL AND arv IS NOT NULL
