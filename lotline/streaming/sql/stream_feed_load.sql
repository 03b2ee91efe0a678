-- uses: loaded_rows
SELECT
    property_id, address, state, zip_code,
    count(*) FILTER (table_name = 'hoa_details') AS hoa_rows,
    count(*) FILTER (table_name = 'rehab_estimates') AS rehab_rows,
    count(*) FILTER (table_name = 'valuations') AS valuation_rows,
    list_price
FROM load_properties
JOIN loaded_rows USING (property_id)
JOIN (SELECT property_id, max(list_price) AS list_price FROM typed_records GROUP BY ALL)
    USING (property_id)
GROUP BY ALL
