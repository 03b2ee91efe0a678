-- uses: printed_summary, gross_yields
SELECT
    property_id, address[:30] AS address, location,
    list_price_text AS list_price, expected_rent_text AS monthly_rent, annual_yield_pct
FROM printed_summary
JOIN gross_yields USING (property_id)
ORDER BY annual_yield_pct DESC, property_id
LIMIT 5
