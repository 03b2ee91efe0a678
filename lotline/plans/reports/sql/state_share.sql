SELECT
    state,
    count(*) AS "count",
    ((20000 * count(*) + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS percentage
FROM (SELECT state, count(*) OVER () AS total FROM stored_properties)
WHERE length(state) > 0
GROUP BY state, total
ORDER BY count(*) DESC, state
