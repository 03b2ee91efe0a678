-- uses: table_names, stored_rows
SELECT
    table_name,
    count(id) AS records,
    coalesce(max(id), 0) AS max_id,
    sum(amount)::DECIMAL(22, 2) AS amount_total
FROM table_names
LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name
