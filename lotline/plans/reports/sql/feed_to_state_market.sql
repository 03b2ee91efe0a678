-- uses: load_properties, load_hoa_details, load_rehab_estimates
SELECT
    state,
    count(*) AS property_count,
    format('{:,}', round(avg(price))::BIGINT) AS avg_list_price,
    format('{:,}', round(avg(rent))::BIGINT) AS avg_rent
FROM load_properties
JOIN (
    SELECT property_id, max(list_price) AS price, max(expected_rent) AS rent
    FROM typed_records GROUP BY ALL
) USING (property_id)
LEFT JOIN (SELECT DISTINCT property_id, dues, frequency FROM load_hoa_details) USING (property_id)
LEFT JOIN (
    SELECT DISTINCT property_id, estimate_amount, scope FROM load_rehab_estimates
) USING (property_id)
WHERE state IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
ORDER BY property_count DESC, state
LIMIT 10
