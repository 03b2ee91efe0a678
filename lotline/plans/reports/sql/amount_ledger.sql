-- uses: stored_rows
SELECT table_name, id, property_id, amount FROM stored_rows WHERE table_name <> 'properties'
