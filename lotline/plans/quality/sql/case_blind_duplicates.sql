SELECT upper(strip_accents(property_id)) AS folded_title, count(*) AS row_count
FROM stored_properties
GROUP BY ALL
HAVING count(*) > 1
