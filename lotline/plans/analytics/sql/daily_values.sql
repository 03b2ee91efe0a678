-- uses: price_labels
-- Per property, mapped type and day, the positive value with the greatest id.
SELECT property_id, valuation_type, price_column, valuation_date, estimated_value AS amount
FROM stored_valuations
JOIN price_labels USING (valuation_type)
WHERE property_id IS NOT NULL AND valuation_date IS NOT NULL AND estimated_value > 0
QUALIFY id = max(id) OVER (PARTITION BY property_id, valuation_type, valuation_date)
