-- uses: property_decades
SELECT state, decade, count(*) AS property_count
FROM stored_properties
JOIN property_decades USING (property_id)
GROUP BY ALL
