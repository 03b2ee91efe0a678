-- uses: printed_summary
SELECT
    property_id, address[:30] AS address, location,
    list_price_text AS list_price, zestimate_text AS zestimate, expected_rent_text AS monthly_rent
FROM printed_summary AS summary
WHERE summary.list_price IS NOT NULL
ORDER BY summary.list_price DESC, property_id
LIMIT 5
