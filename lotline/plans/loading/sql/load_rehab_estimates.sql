-- uses: rows_with_rehab, rehab_amounts_as_text
SELECT
    row_number() OVER (ORDER BY source_row) AS id,
    property_id, estimate_amount, calculation_amount,
    'Underwriting: ' || underwriting_rehab || ', Calculation: ' || rehab_calculation AS scope,
    NULL::VARCHAR AS paint_needed, NULL::VARCHAR AS flooring_needed,
    NULL::VARCHAR AS kitchen_needed, NULL::VARCHAR AS bathroom_needed,
    NULL::VARCHAR AS hvac_needed, TIMESTAMP '2025-01-01' AS created_at
FROM rows_with_rehab
JOIN rehab_amounts_as_text USING (source_row)
