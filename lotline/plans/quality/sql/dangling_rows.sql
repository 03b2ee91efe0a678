-- uses: check_child_keys
SELECT table_name, id, property_id FROM check_child_keys WHERE problem = 'no_parent'
