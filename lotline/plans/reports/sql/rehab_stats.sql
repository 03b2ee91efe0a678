SELECT
    count(*) AS properties_with_rehab,
    format('{:,}', round(avg(estimate_amount))::BIGINT) AS avg_rehab_cost,
    format('{:,}', round(sum(estimate_amount))::BIGINT) AS total_rehab_cost
FROM stored_rehab_estimates
WHERE estimate_amount > 0
