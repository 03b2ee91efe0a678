-- uses: daily_values
-- Every property with its latest value of each type.
SELECT *
FROM stored_properties
LEFT JOIN (
    PIVOT daily_values
    ON price_column IN ('list_price', 'zestimate', 'redfin_value', 'arv', 'expected_rent')
    USING arg_max(amount, valuation_date)
    GROUP BY property_id
) USING (property_id)
