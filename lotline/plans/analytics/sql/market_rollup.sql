-- uses: current_prices
SELECT
    CASE grouping(state, city, zip_code)
        WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all'
    END AS level,
    state, city, zip_code,
    count(*) AS property_count,
    count(list_price) AS priced_count,
    avg(list_price) AS avg_price,
    median(CASE WHEN sqft_total > 0 THEN list_price / sqft_total END) AS median_price_per_sqft
FROM current_prices
GROUP BY ROLLUP (state, city, zip_code)
