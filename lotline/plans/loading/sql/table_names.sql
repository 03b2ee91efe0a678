-- The four tables.
SELECT unnest(['properties', 'hoa_details', 'rehab_estimates', 'valuations']) AS table_name
