SELECT
    id,
    property_id,
    (round((calculation_amount * 100)::BIGINT * 1000 / nullif(estimate_amount * 100, 0))::BIGINT
        * 0.1)::DECIMAL(18, 1) AS calculation_pct
FROM stored_rehab_estimates
