-- uses: typed_records
SELECT row_number() OVER (ORDER BY source_row) AS id, source_row, property_id AS property_title
FROM typed_records
