WITH outcomes AS (
    SELECT
        property_id, valuation_type, estimated_value, source, valuation_date,
        CASE
            WHEN property_id IS NULL THEN 'null_key'
            WHEN property_id NOT IN (SELECT property_id FROM stored_properties) THEN 'no_parent'
            WHEN estimated_value IS NULL OR estimated_value <= 0 THEN 'bad_value'
            WHEN valuation_date IS NULL THEN 'no_date'
            ELSE 'accepted'
        END AS outcome
    FROM stored_valuations
)
SELECT
    outcome, valuation_type, count(*) AS row_count,
    sum(estimated_value)::DECIMAL(22, 2) AS total_value
FROM (
    SELECT DISTINCT * FROM outcomes WHERE outcome = 'accepted'
    UNION ALL
    SELECT * FROM outcomes WHERE outcome <> 'accepted'
)
GROUP BY ALL
