-- uses: load_valuations
SELECT property_id, valuation_date, count(*) AS valuation_rows FROM load_valuations GROUP BY ALL
