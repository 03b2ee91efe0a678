-- uses: titled_rows, cleaned_texts, parsed_numbers
SELECT * EXCLUDE (title, oversize, cell), cell['hoa_flag'].present AS hoa_flag
FROM titled_rows
JOIN cleaned_texts USING (source_row)
JOIN parsed_numbers USING (source_row)
JOIN feed_rows USING (source_row)
