-- uses: feed_cells
SELECT
    column_name,
    count(source_row) AS row_count,
    count(source_row) - count(present) AS missing_cells,
    count(DISTINCT present) AS distinct_values,
    min(length(present))::INTEGER AS min_length,
    max(length(present))::INTEGER AS max_length,
    first(present ORDER BY occurrences DESC, present) AS top_value,
    coalesce(max(occurrences), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE property_feed) WHERE column_name <> 'source_row')
LEFT JOIN (
    SELECT *, count(present) OVER (PARTITION BY column_name, present) AS occurrences
    FROM feed_cells
) USING (column_name)
GROUP BY column_name
