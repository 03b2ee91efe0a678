-- uses: current_prices
SELECT
    property_id, city, state, list_price,
    coalesce((zestimate + redfin_value) * 0.5, zestimate, redfin_value)::DECIMAL(13, 3)
        AS market_value,
    list_count([zestimate, redfin_value])::INTEGER AS estimates,
    (market_value - list_price) * 100 / market_value AS discount_pct
FROM current_prices
WHERE list_price * 10 <= market_value * 9
