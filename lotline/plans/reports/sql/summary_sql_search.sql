-- uses: property_summary
SELECT property_id, city, state, bedrooms, list_price, expected_rent, count(*) AS matching_rows
FROM property_summary
WHERE property_type = 'Single Family'
    AND bedrooms >= 3
    AND list_price >= 50000 AND list_price <= 400000
    AND coalesce(hoa_dues, 0) <= 100
GROUP BY ALL
