SELECT
    property_type,
    count(*) AS "count",
    ((20000 * count(*) + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS percentage
FROM (SELECT property_type, count(*) OVER () AS total FROM stored_properties)
WHERE length(property_type) > 0
GROUP BY property_type, total
ORDER BY count(*) DESC, property_type
