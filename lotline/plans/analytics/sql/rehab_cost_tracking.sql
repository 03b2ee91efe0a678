SELECT
    property_id,
    len(amounts) AS estimates,
    len(list_filter(range(1, len(amounts)), lambda i: amounts[i] <> amounts[i + 1])) AS revisions,
    amounts[1] AS first_amount,
    amounts[-1] AS current_amount,
    list_max(amounts) AS peak_amount,
    current_amount - first_amount AS change_amount
FROM (
    SELECT property_id, list(estimate_amount ORDER BY id) AS amounts
    FROM stored_rehab_estimates
    WHERE property_id IS NOT NULL AND estimate_amount > 0
    GROUP BY property_id
)
WHERE revisions > 0
