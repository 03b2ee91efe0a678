SELECT
    property_id, valuation_type, id, valuation_date, estimated_value, source,
    count(*) OVER (PARTITION BY property_id, valuation_type) AS valuations_seen
FROM stored_valuations
WHERE property_id IS NOT NULL AND valuation_type IS NOT NULL AND valuation_date IS NOT NULL
    AND estimated_value > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY property_id, valuation_type ORDER BY valuation_date DESC, id DESC
)
