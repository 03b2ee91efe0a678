SELECT id, estimated_value, format('{:,}', round(estimated_value)::BIGINT) AS shown
FROM stored_valuations
