SELECT property_id, address, city, state FROM stored_properties ORDER BY id LIMIT 3
