SELECT id, property_id, estimated_value, valuation_date
FROM stored_valuations
WHERE valuation_type = 'List Price' AND estimated_value <= 50000
