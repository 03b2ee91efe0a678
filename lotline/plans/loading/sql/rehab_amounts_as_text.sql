-- uses: feed_rows
SELECT
    source_row,
    cell['underwriting_rehab'].dollars AS underwriting_rehab,
    cell['rehab_calculation'].dollars AS rehab_calculation
FROM feed_rows
WHERE title IS NOT NULL
