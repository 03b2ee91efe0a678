-- uses: property_summary
SELECT
    state,
    count(*) AS property_count,
    round(avg(list_price))::DECIMAL(18, 0) AS avg_list_price,
    round(avg(expected_rent))::DECIMAL(18, 0) AS avg_rent
FROM property_summary
WHERE length(state) > 0
GROUP BY ALL
HAVING count(*) >= 5
