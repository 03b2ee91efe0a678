SELECT *
FROM (VALUES
    ('Properties', (SELECT count(*) FROM stored_properties)),
    ('HOA Details', (SELECT count(*) FROM stored_hoa_details)),
    ('Rehab Estimates', (SELECT count(*) FROM stored_rehab_estimates)),
    ('Valuations', (SELECT count(*) FROM stored_valuations))
) AS counts (table_name, record_count)
ORDER BY record_count DESC, table_name
