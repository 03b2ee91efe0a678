-- uses: load_properties, load_hoa_details, load_rehab_estimates, load_valuations
WITH steps (step_no, step) AS (
    VALUES (1, 'created'), (2, 'filled'), (3, 'appended'), (4, 'deleted'), (5, 'reloaded')
),
shown AS (
    SELECT step_no, property_id
    FROM stored_properties, steps
    WHERE step_no IN (2, 3) OR step_no = 4 AND NOT EXISTS (
        FROM property_changes AS changes
        WHERE change_type = 'delete' AND changes.property_id = stored_properties.property_id)
    UNION ALL
    SELECT 5, property_id FROM load_properties
),
dues AS (
    SELECT step_no, property_id, dues, frequency FROM stored_hoa_details, steps WHERE step_no < 5
    UNION
    SELECT 5, property_id, dues, frequency FROM load_hoa_details
),
estimates AS (
    SELECT step_no, property_id, estimate_amount, scope
    FROM stored_rehab_estimates, steps
    WHERE step_no < 5
    UNION
    SELECT 5, property_id, estimate_amount, scope FROM load_rehab_estimates
),
prices AS (
    SELECT step_no, property_id,
        max(estimated_value) FILTER (valuation_type = 'List Price') AS list_price,
        max(estimated_value) FILTER (valuation_type = 'Monthly Rent') AS rent
    FROM (
        FROM stored_valuations, steps
        WHERE step_no = 2 OR step_no < 5 AND valuation_date IS DISTINCT FROM DATE '2025-01-01'
        UNION ALL
        FROM load_valuations, steps WHERE step_no > 2)
    GROUP BY ALL
)
SELECT
    step_no, step,
    count(property_id) AS summary_rows, count(DISTINCT property_id) AS properties,
    sum(list_price) AS list_price_total, sum(rent) AS rent_total,
    sum(dues) AS dues_total, sum(estimate_amount) AS rehab_total
FROM steps
LEFT JOIN shown USING (step_no)
LEFT JOIN prices USING (step_no, property_id)
LEFT JOIN dues USING (step_no, property_id)
LEFT JOIN estimates USING (step_no, property_id)
GROUP BY ALL
