SELECT format(
    'Database contains {} properties across {} states with {} total valuations',
    count(*), count(DISTINCT state), (SELECT count(*) FROM stored_valuations)
) AS summary_info
FROM stored_properties
