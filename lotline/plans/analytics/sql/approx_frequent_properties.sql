SELECT property_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM stored_valuations
WHERE property_id IS NOT NULL
GROUP BY property_id
QUALIFY approx_rows * 1000 >= total_rows
