-- uses: feed_cells
SELECT row_number() OVER (ORDER BY source_row) AS record_no, * EXCLUDE (source_row)
FROM (
    PIVOT feed_cells
    ON column_name IN (
        'property_title', 'address', 'city', 'state', 'zip', 'property_type', 'parking',
        'year_built', 'bed', 'bath', 'sqft_total', 'sqft_basement', 'hoa', 'underwriting_rehab',
        'rehab_calculation', 'redfin_value', 'list_price', 'zestimate', 'arv', 'expected_rent',
        'hoa_flag'
    )
    USING max(present)
    GROUP BY source_row
)
