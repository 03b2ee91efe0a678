-- uses: property_summary
SELECT
    property_id,
    state,
    (SELECT count(DISTINCT (dues, frequency)) FROM stored_hoa_details AS child
        WHERE child.property_id = summary.property_id) AS hoa_versions,
    (SELECT count(DISTINCT (estimate_amount, scope)) FROM stored_rehab_estimates AS child
        WHERE child.property_id = summary.property_id) AS rehab_versions,
    count(*) AS summary_rows
FROM property_summary AS summary
GROUP BY property_id, state
HAVING count(*) > 1
