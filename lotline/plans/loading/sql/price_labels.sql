-- The five price columns in load order, with the labels of their valuations.
SELECT *
FROM (VALUES
    (1, 'redfin_value', 'Redfin Estimate', 'Redfin'),
    (2, 'list_price', 'List Price', 'Market'),
    (3, 'zestimate', 'Zestimate', 'Zillow'),
    (4, 'arv', 'After Repair Value', 'Analysis'),
    (5, 'expected_rent', 'Monthly Rent', 'Rental Market')
) AS labels (load_order, price_column, valuation_type, price_source)
