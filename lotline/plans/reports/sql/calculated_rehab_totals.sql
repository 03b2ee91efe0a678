SELECT
    count(*) AS row_count,
    (round(avg(calculation_amount * 100))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_cost,
    sum(calculation_amount)::DECIMAL(22, 2) AS total_cost
FROM stored_rehab_estimates
WHERE calculation_amount > 0
