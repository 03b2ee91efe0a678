-- uses: feed_cells
SELECT source_row, column_name, raw AS raw_value, stripped
FROM feed_cells
WHERE kind = 'text' AND stripped <> raw
