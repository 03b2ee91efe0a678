SELECT property_id, stored_valuations.id, valuation_type, estimated_value, city, state
FROM stored_valuations
JOIN stored_properties USING (property_id)
