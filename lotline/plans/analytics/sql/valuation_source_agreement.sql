-- uses: daily_values
SELECT
    a.valuation_type AS type_a,
    b.valuation_type AS type_b,
    count(*) AS pairs,
    median(a.amount / b.amount) AS median_ratio,
    count(*) FILTER (abs(a.amount - b.amount) * 10 <= b.amount) AS close_pairs,
    CASE WHEN count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1
        THEN corr(ln(a.amount), ln(b.amount)) END AS log_correlation
FROM daily_values AS a
JOIN daily_values AS b USING (property_id, valuation_date)
WHERE a.valuation_type < b.valuation_type
    AND 'Monthly Rent' NOT IN (a.valuation_type, b.valuation_type)
GROUP BY ALL
