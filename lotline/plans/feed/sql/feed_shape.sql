SELECT
    count(*) AS row_count,
    (SELECT count(*) - 1 FROM (DESCRIBE property_feed))::INTEGER AS column_count
FROM property_feed
