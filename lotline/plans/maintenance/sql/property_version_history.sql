WITH changes AS (
    SELECT DISTINCT
        *,
        CASE WHEN change_type <> 'delete' THEN (
            address, year_built, city, state, zip_code, property_type,
            bedrooms, bathrooms, sqft_total, sqft_basement, parking
        ) END AS left_open
    FROM property_changes
    WHERE change_type IN ('insert', 'update', 'delete')
),
effective AS (
    SELECT * EXCLUDE (left_open)
    FROM changes
    QUALIFY left_open IS DISTINCT FROM
        lag(left_open) OVER (PARTITION BY property_id ORDER BY changed_at, change_id)
)
SELECT
    property_id,
    (count(*) FILTER (change_type <> 'delete') OVER timeline)::INTEGER AS version_no,
    change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to,
    * EXCLUDE (property_id, change_id, change_type, changed_at)
FROM effective
WINDOW timeline AS (PARTITION BY property_id ORDER BY changed_at, change_id)
QUALIFY change_type <> 'delete'
