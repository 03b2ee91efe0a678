-- Every property's positive estimate with the greatest id.
SELECT * EXCLUDE (id, created_at)
FROM stored_rehab_estimates
WHERE estimate_amount > 0
QUALIFY id = max(id) OVER (PARTITION BY property_id)
