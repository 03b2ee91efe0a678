-- uses: feed_clean
SELECT
    property_title,
    count(*) AS row_count,
    min(source_row) AS first_row,
    max(source_row) AS last_row,
    count(DISTINCT (
        address, city, state, zip, property_type, parking,
        year_built, bed, bath, sqft_total, sqft_basement
    )) AS versions
FROM feed_clean
GROUP BY property_title
HAVING count(*) > 1
