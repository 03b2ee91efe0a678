-- uses: rows_with_dues
SELECT
    row_number() OVER (ORDER BY source_row) AS id,
    property_id, dues, frequency, NULL::VARCHAR AS hoa_flag, TIMESTAMP '2025-01-01' AS created_at
FROM rows_with_dues
