SELECT
    frequency,
    count(*) AS row_count,
    (round(avg(dues * 100))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_dues,
    min(dues) AS min_dues,
    max(dues) AS max_dues
FROM stored_hoa_details
GROUP BY ALL
