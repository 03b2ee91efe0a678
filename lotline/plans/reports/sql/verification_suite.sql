-- uses: record_counts, integrity_report, sample_properties, sample_valuations, summary_listing
-- uses: state_market, property_type_share, decade_distribution, valuation_stats
-- uses: top_value_properties, best_rental_yields, rehab_stats, high_rehab_ratio
-- uses: completeness_report, dataset_summary, table_names
SELECT *
FROM (VALUES
    (1, 'table_overview', (SELECT count(*) FROM table_names)),
    (2, 'record_counts', (SELECT count(*) FROM record_counts)),
    (3, 'integrity_report', (SELECT count(*) FROM integrity_report)),
    (4, 'sample_properties', (SELECT count(*) FROM sample_properties)),
    (5, 'sample_valuations', (SELECT count(*) FROM sample_valuations)),
    (6, 'summary_listing', (SELECT count(*) FROM summary_listing)),
    (7, 'state_market', (SELECT count(*) FROM state_market)),
    (8, 'property_type_share', (SELECT count(*) FROM property_type_share)),
    (9, 'decade_distribution', (SELECT count(*) FROM decade_distribution)),
    (10, 'valuation_stats', (SELECT count(*) FROM valuation_stats)),
    (11, 'top_value_properties', (SELECT count(*) FROM top_value_properties)),
    (12, 'best_rental_yields', (SELECT count(*) FROM best_rental_yields)),
    (13, 'rehab_stats', (SELECT count(*) FROM rehab_stats)),
    (14, 'high_rehab_ratio', (SELECT count(*) FROM high_rehab_ratio)),
    (15, 'completeness_report', (SELECT count(*) FROM completeness_report)),
    (16, 'dataset_summary', (SELECT count(*) FROM dataset_summary))
) AS reports ("position", report, row_count)
