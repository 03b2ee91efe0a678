-- uses: current_prices
WITH RECURSIVE clipping (state, property_count, rounds, kept) AS (
    SELECT state, count(*), 0, list(list_price / sqft_total)
    FROM current_prices
    WHERE list_price IS NOT NULL AND sqft_total > 0
    GROUP BY state
    UNION ALL
    SELECT
        state, property_count, rounds + 1,
        list_filter(kept, lambda price: abs(price - mean) <= 3 * deviation + 1e-9) AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM clipping)
    WHERE len(remaining) < len(kept)
)
SELECT
    state, property_count, len(kept) AS kept_count, rounds,
    list_avg(kept) AS mean_per_sqft, list_min(kept) AS min_per_sqft, list_max(kept) AS max_per_sqft
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY state)
