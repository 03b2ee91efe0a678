SELECT property_id, dues, frequency FROM stored_hoa_details ORDER BY id LIMIT 10
