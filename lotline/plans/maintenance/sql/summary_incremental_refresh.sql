-- uses: property_prices
SELECT
    *,
    property_id IN (
        SELECT property_id
        FROM stored_valuations
        SEMI JOIN price_labels USING (valuation_type)
        WHERE property_id IS NOT NULL
        GROUP BY property_id, valuation_type
        HAVING max(estimated_value) IS DISTINCT FROM
            max(estimated_value) FILTER (created_at IS NULL OR created_at < TIMESTAMP '2024-12-01')
    ) AS changed
FROM property_prices
