-- uses: typed_records, price_labels
SELECT
    row_number() OVER (ORDER BY load_order, source_row) AS id,
    property_id, valuation_type, estimated_value, price_source AS source,
    DATE '2025-01-01' AS valuation_date, NULL::DECIMAL(3, 2) AS confidence_score,
    TIMESTAMP '2025-01-01' AS created_at
FROM (
    UNPIVOT typed_records ON redfin_value, list_price, zestimate, arv, expected_rent
    INTO NAME price_column VALUE estimated_value
)
JOIN price_labels USING (price_column)
