-- uses: current_prices
-- In CSV, empty text cannot be told from null.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM (
    SELECT
        property_id AS property_title,
        address, city, state, zip_code AS zip, property_type, parking,
        year_built, bedrooms AS bed, bathrooms AS bath, sqft_total, sqft_basement,
        dues AS hoa, frequency AS hoa_flag,
        estimate_amount AS underwriting_rehab, calculation_amount AS rehab_calculation,
        redfin_value, list_price, zestimate, arv, expected_rent
    FROM current_prices
    LEFT JOIN (
        SELECT DISTINCT ON (property_id) property_id, dues, frequency
        FROM stored_hoa_details ORDER BY id DESC
    ) USING (property_id)
    LEFT JOIN (
        SELECT DISTINCT ON (property_id) property_id, estimate_amount, calculation_amount
        FROM stored_rehab_estimates ORDER BY id DESC
    ) USING (property_id)
)
