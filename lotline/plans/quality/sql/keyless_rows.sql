-- uses: stored_rows
SELECT table_name, id, created_at FROM stored_rows WHERE id IS NULL OR property_id IS NULL
