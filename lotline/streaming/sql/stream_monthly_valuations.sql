-- uses: price_labels
SELECT
    date_trunc('month', valuation_date)::DATE AS month_start,
    state,
    valuation_type,
    count(*) AS valuation_count,
    sum(estimated_value)::DECIMAL(22, 2) AS total_value,
    min(estimated_value) AS min_value,
    max(estimated_value) AS max_value
FROM stored_valuations
JOIN stored_properties USING (property_id)
SEMI JOIN price_labels USING (valuation_type)
WHERE valuation_date IS NOT NULL AND estimated_value > 0
GROUP BY ALL
