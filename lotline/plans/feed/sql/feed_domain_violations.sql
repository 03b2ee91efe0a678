-- uses: feed_cells
SELECT
    source_row, column_name, title AS property_title, raw AS raw_value,
    if(kind IN ('whole', 'money'), 'out_of_range', 'too_long') AS problem
FROM feed_cells
WHERE title IS NOT NULL AND oversize
