-- uses: property_prices
-- Whole cents and integer division round exactly; DuckDB divides decimals as doubles.
SELECT
    property_id, list_price, expected_rent,
    ((expected_rent * 24000000 + list_price * 100)::BIGINT // (list_price * 200)::BIGINT * 0.01)
        ::DECIMAL(18, 2) AS annual_yield_pct
FROM (SELECT * REPLACE (expected_rent::DECIMAL(24, 2) AS expected_rent) FROM property_prices)
WHERE list_price > 50000 AND expected_rent > 500
