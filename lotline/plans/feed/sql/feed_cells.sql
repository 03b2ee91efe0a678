-- Every cell of the feed, with all the ways in which it can be read.
WITH rules (column_name, kind, size_limit) AS (
    VALUES
        ('property_title', 'verbatim', 255), ('hoa_flag', 'verbatim', 50),
        ('address', 'text', NULL), ('city', 'text', 255), ('state', 'text', 255),
        ('zip', 'text', 10), ('property_type', 'text', 100), ('parking', 'text', 100),
        ('year_built', 'whole', 2147483648), ('bed', 'whole', 2147483648),
        ('bath', 'whole', 2147483648), ('sqft_total', 'whole', 2147483648),
        ('sqft_basement', 'whole', 2147483648), ('hoa', 'money', 100000000),
        ('underwriting_rehab', 'money', 10000000000), ('rehab_calculation', 'money', 10000000000),
        ('redfin_value', 'money', 10000000000), ('list_price', 'money', 10000000000),
        ('zestimate', 'money', 10000000000), ('arv', 'money', 10000000000),
        ('expected_rent', 'money', 10000000000)
),
cells AS (
    SELECT
        source_row, column_name, raw,
        CASE WHEN raw NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN raw END AS present,
        regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        regexp_extract(
            raw, '^[\t-\r ]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t-\r ]*$', 1
        ) AS digits
    FROM property_feed
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
),
readings AS (
    SELECT
        * EXCLUDE (digits),
        CASE WHEN present IS NOT NULL AND stripped NOT IN ('', 'nan', 'NaN', 'None')
            THEN stripped END AS cleaned,
        if(isfinite(TRY_CAST(digits AS DOUBLE)), TRY_CAST(digits AS DOUBLE), NULL) AS number,
        round(TRY_CAST(digits AS DECIMAL(38, 20)), 2) AS cents
    FROM cells
)
SELECT
    * EXCLUDE (size_limit),
    number > if(column_name = 'year_built', 1800, 0) AS in_range,
    coalesce(CASE kind
        WHEN 'verbatim' THEN length(present) > size_limit
        WHEN 'text' THEN length(cleaned) > size_limit
        WHEN 'whole' THEN number >= size_limit
        WHEN 'money' THEN number >= size_limit OR cents >= size_limit
    END, false) AS oversize,
    max(present) FILTER (column_name = 'property_title') OVER (PARTITION BY source_row) AS title
FROM readings
LEFT JOIN rules USING (column_name)
