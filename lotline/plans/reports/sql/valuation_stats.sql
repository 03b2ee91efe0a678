SELECT valuation_type, property_count, format('{:,}', round(COLUMNS('_value$'))::BIGINT)
FROM (
    SELECT
        valuation_type, count(*) AS property_count,
        avg(amount) AS avg_value, min(amount) AS min_value, max(amount) AS max_value
    FROM (SELECT valuation_type, estimated_value AS amount FROM stored_valuations)
    WHERE amount > 0
    GROUP BY ALL
) AS figures
ORDER BY figures.avg_value DESC, valuation_type NULLS FIRST
