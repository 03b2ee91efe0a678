SELECT * FROM stored_valuations ANTI JOIN stored_properties USING (property_id)
