-- uses: stored_rows
SELECT
    property_id, address, state, zip_code,
    count(*) FILTER (table_name = 'hoa_details') AS hoa_rows,
    count(*) FILTER (table_name = 'rehab_estimates') AS rehab_rows,
    count(*) FILTER (table_name = 'valuations') AS valuation_rows
FROM stored_properties
JOIN stored_rows USING (property_id)
GROUP BY ALL
