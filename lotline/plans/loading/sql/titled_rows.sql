-- uses: feed_rows
SELECT source_row, title AS property_title FROM feed_rows WHERE title IS NOT NULL
