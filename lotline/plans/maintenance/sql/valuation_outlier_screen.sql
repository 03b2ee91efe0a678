SELECT
    id, property_id, valuation_type, estimated_value,
    median(estimated_value::DECIMAL(13, 3)) OVER series AS median_value,
    count(*) OVER series AS group_values,
    CASE
        WHEN estimated_value >= 5 * median_value THEN 'high'
        WHEN median_value >= 5 * estimated_value THEN 'low'
    END AS direction
FROM stored_valuations
WHERE property_id IS NOT NULL AND valuation_type IS NOT NULL AND estimated_value > 0
WINDOW series AS (PARTITION BY property_id, valuation_type)
QUALIFY group_values >= 3 AND direction IS NOT NULL
