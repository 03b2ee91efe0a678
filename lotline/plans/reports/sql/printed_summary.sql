-- uses: property_summary, property_captions
-- The summary with its captions, and with every amount also as text in <name>_text.
SELECT
    *,
    format('{:,}', round(COLUMNS(
        '^(sqft_total|list_price|zestimate|expected_rent|hoa_dues|rehab_estimate)$'
    ))::BIGINT) AS '\1_text'
FROM property_summary
JOIN property_captions USING (property_id)
