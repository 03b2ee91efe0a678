-- uses: typed_records
SELECT
    source_row, property_title, address, city, state, zip, property_type, parking, year_built,
    bed, bath, sqft_total, sqft_basement, hoa, underwriting_rehab, rehab_calculation, redfin_value,
    list_price, zestimate, arv, expected_rent, hoa_flag, reviewed_status, most_recent_status,
    source, market, occupancy, flood, street_address, notes
FROM property_feed
WHERE source_row IN (SELECT min(source_row) FROM typed_records GROUP BY property_id)
