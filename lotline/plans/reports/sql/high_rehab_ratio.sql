-- uses: printed_summary
SELECT
    property_id, address[:25] AS address, location,
    list_price_text AS list_price, rehab_estimate_text AS rehab_cost,
    (((rehab_estimate * 100)::BIGINT * 2000 + (summary.list_price * 100)::BIGINT)
        // (summary.list_price * 200)::BIGINT * 0.1)::DECIMAL(18, 1) AS rehab_pct
FROM printed_summary AS summary
WHERE rehab_estimate > 0 AND summary.list_price > 0
ORDER BY rehab_pct DESC, property_id, rehab_estimate
LIMIT 5
