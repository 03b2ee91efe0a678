-- uses: incomplete_addresses
SELECT
    metric,
    "count",
    if(metric = 'Total Properties', '100', (tenths * 0.1)::VARCHAR) || '%' AS completeness
FROM (
    SELECT
        *,
        (SELECT (2000 * "count" + count(*)) // nullif(2 * count(*), 0) FROM stored_properties)
            AS tenths
    FROM (VALUES
        ('Total Properties', (SELECT count(*) FROM stored_properties)),
        ('Properties with Valuations', (SELECT count(DISTINCT property_id) FROM stored_valuations)),
        ('Properties with HOA Data', (SELECT count(*) FROM stored_hoa_details)),
        ('Properties with Rehab Data', (SELECT count(*) FROM stored_rehab_estimates)),
        ('Properties with Complete Address', (
            SELECT count(*) FROM stored_properties
            ANTI JOIN incomplete_addresses USING (property_id)
        ))
    ) AS counts (metric, "count")
)
