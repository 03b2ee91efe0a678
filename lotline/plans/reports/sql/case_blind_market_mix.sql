-- uses: property_summary
WITH stated AS (
    SELECT property_id, dimension, spelling, upper(strip_accents(spelling)) AS market
    FROM stored_properties UNPIVOT (spelling FOR dimension IN (state, property_type))
    WHERE spelling <> ''
),
markets AS (
    SELECT dimension, market, first(spelling ORDER BY users DESC, spelling) AS label,
        count(*) AS spellings, sum(users)::BIGINT AS property_count
    FROM (SELECT dimension, market, spelling, count(*) AS users FROM stated GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    dimension, label, spellings, property_count,
    ((20000 * property_count + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS percentage,
    count(*) AS summary_rows, avg(list_price) AS avg_list_price, avg(expected_rent) AS avg_rent
FROM markets
JOIN stated USING (dimension, market)
JOIN property_summary USING (property_id),
    (SELECT count(*) AS total FROM stored_properties)
GROUP BY ALL
