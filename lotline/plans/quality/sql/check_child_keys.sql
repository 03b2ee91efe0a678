-- uses: stored_rows
SELECT table_name, id, property_id, if(property_id IS NULL, 'null_key', 'no_parent') AS problem
FROM stored_rows
ANTI JOIN stored_properties USING (property_id)
