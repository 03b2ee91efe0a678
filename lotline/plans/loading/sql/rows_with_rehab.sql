-- uses: typed_records
SELECT source_row, property_id, estimate_amount, calculation_amount
FROM typed_records
WHERE estimate_amount IS NOT NULL OR calculation_amount IS NOT NULL
