-- uses: feed_rows
SELECT
    source_row,
    cell['address'].cleaned AS address,
    cell['city'].cleaned AS city,
    cell['state'].cleaned AS state,
    cell['zip'].cleaned AS zip,
    cell['property_type'].cleaned AS property_type,
    cell['parking'].cleaned AS parking
FROM feed_rows
WHERE title IS NOT NULL
