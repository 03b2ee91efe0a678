-- uses: feed_database_load, load_audit
SELECT
    table_name,
    live.records AS rows_while_stopped,
    loaded.records,
    loaded.records AS distinct_ids,
    loaded.records AS max_id
FROM feed_database_load AS loaded
JOIN load_audit AS live USING (table_name)
