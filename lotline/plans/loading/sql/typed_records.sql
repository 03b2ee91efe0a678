-- uses: feed_rows
SELECT
    source_row,
    title AS property_id,
    cell['address'].cleaned AS address,
    cell['city'].cleaned AS city,
    cell['state'].cleaned AS state,
    cell['zip'].cleaned AS zip_code,
    cell['property_type'].cleaned AS property_type,
    cell['parking'].cleaned AS parking,
    cell['year_built'].whole AS year_built,
    cell['bed'].whole AS bedrooms,
    cell['bath'].whole AS bathrooms,
    cell['sqft_total'].whole AS sqft_total,
    cell['sqft_basement'].whole AS sqft_basement,
    TRY_CAST(cell['hoa'].money AS DECIMAL(10, 2)) AS dues,
    cell['underwriting_rehab'].money AS estimate_amount,
    cell['rehab_calculation'].money AS calculation_amount,
    coalesce(cell['hoa_flag'].present, 'Monthly') AS frequency,
    cell['redfin_value'].money AS redfin_value,
    cell['list_price'].money AS list_price,
    cell['zestimate'].money AS zestimate,
    cell['arv'].money AS arv,
    cell['expected_rent'].money AS expected_rent
FROM feed_rows
WHERE title IS NOT NULL AND NOT oversize
