SELECT address, city, estimate_amount
FROM stored_rehab_estimates
JOIN stored_properties USING (property_id)
ORDER BY estimate_amount DESC NULLS LAST, property_id
LIMIT 10
