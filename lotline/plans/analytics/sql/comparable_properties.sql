-- uses: current_prices
SELECT
    own.property_id,
    (row_number() OVER (
        PARTITION BY own.id ORDER BY abs(own.sqft_total - other.sqft_total), other.id
    ))::INTEGER AS comp_rank,
    other.property_id AS comp_property_id,
    abs(own.sqft_total - other.sqft_total) AS sqft_gap,
    other.list_price AS comp_price
FROM current_prices AS own
JOIN current_prices AS other USING (zip_code, property_type)
WHERE zip_code <> '' AND property_type <> '' AND own.sqft_total > 0 AND other.sqft_total > 0
    AND own.id <> other.id AND other.list_price IS NOT NULL
QUALIFY comp_rank <= 5
