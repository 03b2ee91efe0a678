-- uses: state_means
SELECT state, property_count, format('{:,}', COLUMNS('^avg_')::BIGINT)
FROM state_means
ORDER BY property_count DESC, state
LIMIT 10
