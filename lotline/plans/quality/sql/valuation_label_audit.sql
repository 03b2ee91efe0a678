-- uses: price_labels
SELECT
    valuation_type,
    source,
    price_column AS summary_column,
    count(*) AS row_count,
    count(*) FILTER (estimated_value IS NULL OR estimated_value <= 0) AS bad_values,
    count(*) FILTER (valuation_date IS NULL) AS undated,
    count(*) FILTER (confidence_score < 0 OR confidence_score > 1) AS bad_confidence
FROM stored_valuations
LEFT JOIN price_labels USING (valuation_type)
GROUP BY ALL
