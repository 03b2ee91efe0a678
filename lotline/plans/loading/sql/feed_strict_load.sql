-- uses: feed_database_load, load_audit, feed_clean
SELECT
    table_name,
    CASE table_name
        WHEN 'properties' THEN (SELECT count(DISTINCT property_title) FROM feed_clean)
        WHEN 'hoa_details' THEN (SELECT count(*) FROM feed_clean WHERE hoa > 0)
        WHEN 'rehab_estimates' THEN (
            SELECT count(*) FROM feed_clean WHERE underwriting_rehab > 0 OR rehab_calculation > 0
        )
        ELSE (
            SELECT count(*) FROM feed_cells JOIN price_labels ON column_name = price_column
            WHERE title IS NOT NULL AND number > 0
        )
    END AS candidate_rows,
    refused AS oversize_rows,
    refused = 0 AS published,
    if(refused = 0, offered.records, live.records) AS live_rows
FROM (
    SELECT *, (SELECT count(title) FROM feed_rows WHERE oversize) AS refused
    FROM feed_database_load
) AS offered
JOIN load_audit AS live USING (table_name)
