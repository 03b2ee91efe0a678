-- uses: property_prices
SELECT DISTINCT
    property_id, address, city, state, zip_code, property_type, year_built, bedrooms, bathrooms,
    sqft_total, list_price, zestimate, redfin_value, arv, expected_rent,
    dues AS hoa_dues, frequency AS hoa_frequency,
    estimate_amount AS rehab_estimate, scope AS rehab_scope,
    stored_properties.created_at
FROM stored_properties
JOIN property_prices USING (property_id)
LEFT JOIN stored_hoa_details USING (property_id)
LEFT JOIN stored_rehab_estimates USING (property_id)
