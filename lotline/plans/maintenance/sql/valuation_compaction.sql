SELECT
    min(id) AS id, property_id, valuation_type, estimated_value, source, valuation_date,
    count(*) AS copies
FROM stored_valuations
GROUP BY ALL
