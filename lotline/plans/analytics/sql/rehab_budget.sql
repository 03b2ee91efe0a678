-- uses: current_estimates
SELECT
    state,
    property_type,
    count(*) AS property_count,
    sum(estimate_amount)::DECIMAL(22, 2) AS total_estimate,
    sum(if(calculation_amount > 0, calculation_amount, 0))::DECIMAL(22, 2) AS total_calculation,
    sum(estimate_amount) * 100 / sum(sum(estimate_amount)) OVER () AS budget_share_pct,
    count(*) FILTER (paint_needed = 'Yes') AS paint_jobs,
    count(*) FILTER (flooring_needed = 'Yes') AS flooring_jobs,
    count(*) FILTER (kitchen_needed = 'Yes') AS kitchen_jobs,
    count(*) FILTER (bathroom_needed = 'Yes') AS bathroom_jobs,
    count(*) FILTER (hvac_needed = 'Yes') AS hvac_jobs
FROM stored_properties
JOIN current_estimates USING (property_id)
GROUP BY state, property_type
