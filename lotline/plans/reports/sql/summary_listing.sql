-- uses: printed_summary
SELECT
    property_id, address[:35] AS address, location, property_type, year_built, bed_bath,
    sqft_total_text AS sqft, list_price_text AS list_price, expected_rent_text AS monthly_rent,
    zestimate_text AS zestimate, hoa_dues_text AS hoa_dues, rehab_estimate_text AS rehab_cost
FROM printed_summary AS summary
WHERE summary.address IS NOT NULL
ORDER BY
    summary.list_price DESC NULLS LAST, property_id,
    summary.hoa_dues NULLS FIRST, rehab_estimate NULLS FIRST
LIMIT 8
