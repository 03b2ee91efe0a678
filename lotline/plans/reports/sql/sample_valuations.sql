-- uses: readable_valuations
SELECT property_id, valuation_type, shown AS estimated_value, source, valuation_date
FROM stored_valuations
JOIN readable_valuations USING (id)
ORDER BY id
LIMIT 10
