-- uses: stored_rows
SELECT table_name, id, property_id
FROM stored_rows
WHERE property_id IN (SELECT property_id FROM stored_properties)
    AND property_id IN (SELECT property_id FROM property_changes WHERE change_type = 'delete')
