-- uses: typed_records
SELECT source_row, property_id, dues, frequency FROM typed_records WHERE dues IS NOT NULL
