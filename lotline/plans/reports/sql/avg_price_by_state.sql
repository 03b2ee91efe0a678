-- uses: located_valuations
SELECT state, count(*) AS properties, avg(estimated_value) AS avg_price
FROM located_valuations
WHERE valuation_type = 'List Price'
GROUP BY ALL
ORDER BY properties DESC, state NULLS FIRST
