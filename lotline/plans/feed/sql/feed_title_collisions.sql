-- uses: titled_rows
SELECT
    property_title,
    arg_min(property_title, min(source_row)) OVER same AS group_title,
    count(*) OVER same AS spellings,
    count(*) AS row_count
FROM titled_rows
GROUP BY property_title
WINDOW same AS (PARTITION BY upper(strip_accents(property_title)))
QUALIFY spellings > 1
