-- uses: property_directory
WITH modifications AS (
    SELECT * EXCLUDE (change_id, change_type, changed_at)
    FROM property_changes
    WHERE change_type = 'update'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY property_id ORDER BY changed_at DESC, change_id DESC
    )
    EXCEPT
    SELECT * EXCLUDE (id) FROM property_directory
)
SELECT id, modifications.*, created_at, TIMESTAMP '2025-01-01' AS updated_at, true AS modified
FROM stored_properties
JOIN modifications USING (property_id)
UNION ALL
SELECT property_directory.*, created_at, updated_at, false
FROM property_directory
JOIN stored_properties USING (id, property_id)
ANTI JOIN modifications USING (property_id)
