SELECT id, property_id, estimate_amount
FROM stored_rehab_estimates
WHERE estimate_amount > 0
QUALIFY estimate_amount * 100 > round(avg(estimate_amount * 100) OVER ())
