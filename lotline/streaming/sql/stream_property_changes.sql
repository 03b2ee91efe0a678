-- uses: property_directory
SELECT * EXCLUDE (id, change_type)
FROM (
    FROM property_directory
    UNION ALL BY NAME
    FROM property_changes WHERE change_type IN ('insert', 'update', 'delete')
)
QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
    PARTITION BY property_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
