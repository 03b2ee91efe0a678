-- uses: daily_values
WITH months AS (
    SELECT
        state, month_start, count(*) AS property_count,
        median(price::DECIMAL(13, 3)) AS median_price
    FROM (
        SELECT
            property_id,
            date_trunc('month', valuation_date)::DATE AS month_start,
            arg_max(amount, valuation_date) AS price
        FROM daily_values
        WHERE valuation_type = 'List Price'
        GROUP BY ALL
    )
    JOIN stored_properties USING (property_id)
    WHERE length(state) > 0
    GROUP BY ALL
)
SELECT
    this.*,
    this.median_price / last_month.median_price AS month_ratio,
    this.median_price / last_year.median_price AS year_ratio
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.state = this.state
    AND last_month.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.state = this.state AND last_year.month_start = this.month_start - INTERVAL 1 YEAR
