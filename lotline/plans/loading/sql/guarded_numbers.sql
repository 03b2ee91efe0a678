-- uses: feed_cells
PIVOT (FROM feed_cells WHERE title IS NOT NULL)
ON column_name IN (
    'year_built', 'bed', 'bath', 'sqft_total', 'sqft_basement', 'hoa', 'underwriting_rehab',
    'rehab_calculation', 'redfin_value', 'list_price', 'zestimate', 'arv', 'expected_rent'
)
USING max(CASE WHEN in_range THEN number END)
GROUP BY source_row
