-- uses: price_labels
SELECT *
FROM (SELECT property_id FROM stored_properties)
LEFT JOIN (
    PIVOT (FROM stored_valuations JOIN price_labels USING (valuation_type))
    ON price_column IN ('list_price', 'zestimate', 'redfin_value', 'arv', 'expected_rent')
    USING max(estimated_value)
    GROUP BY property_id
) USING (property_id)
