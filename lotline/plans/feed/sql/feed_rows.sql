-- uses: feed_cells
-- Every row of the feed, with the readings of its cells in a map from column names.
SELECT
    source_row,
    title,
    bool_or(oversize) AS oversize,
    map_from_entries(list((column_name, {
        present: present,
        cleaned: cleaned,
        whole: CASE WHEN in_range THEN TRY_CAST(trunc(number) AS INTEGER) END,
        money: CASE WHEN in_range THEN TRY_CAST(cents AS DECIMAL(12, 2)) END,
        dollars: '$' || coalesce(format('{:,.2f}', number), 'nan')
    }))) AS cell
FROM feed_cells
GROUP BY source_row, title
