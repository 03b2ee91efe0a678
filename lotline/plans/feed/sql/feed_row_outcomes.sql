-- uses: feed_rows
SELECT lead_source, outcome, count(*) AS row_count, min(source_row) AS first_row
FROM (
    SELECT
        source_row,
        cell['source'].cleaned AS lead_source,
        CASE
            WHEN title IS NULL THEN 'untitled'
            WHEN oversize THEN 'oversize'
            WHEN source_row = min(source_row) OVER (PARTITION BY title, oversize) THEN 'first'
            WHEN source_row > min(source_row) OVER (
                PARTITION BY
                    property_title, address, city, state, zip, property_type, parking, year_built,
                    bed, bath, sqft_total, sqft_basement, hoa, hoa_flag, underwriting_rehab,
                    rehab_calculation, redfin_value, list_price, zestimate, arv, expected_rent
            ) THEN 'exact_repeat'
            ELSE 'changed_repeat'
        END AS outcome
    FROM feed_rows
    JOIN property_feed USING (source_row)
)
GROUP BY ALL
