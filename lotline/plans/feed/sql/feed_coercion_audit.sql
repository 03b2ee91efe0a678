-- uses: feed_cells
SELECT
    column_name,
    count(title) FILTER (present IS NULL) AS missing_cells,
    count(title) FILTER (present IS NOT NULL AND number IS NULL) AS junk_cells,
    count(title) FILTER (NOT in_range) AS too_low_cells,
    count(title) FILTER (in_range) AS kept_cells,
    count(title) FILTER (in_range AND kind = 'whole' AND number <> trunc(number)) AS truncated_cells
FROM unnest([
    'year_built', 'bed', 'bath', 'sqft_total', 'sqft_basement', 'hoa', 'underwriting_rehab',
    'rehab_calculation', 'redfin_value', 'list_price', 'zestimate', 'arv', 'expected_rent'
]) AS numeric_columns (column_name)
LEFT JOIN feed_cells USING (column_name)
GROUP BY column_name
