SELECT property_id, address, address[:40] AS label FROM stored_properties
