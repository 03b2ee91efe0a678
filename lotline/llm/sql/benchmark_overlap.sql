WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, *,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT true AS is_document, doc_id AS id, text FROM documents
        UNION ALL
        SELECT false, item_id, text FROM benchmark)
),
places AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT text_no, is_document, id, len(words) AS n_words,
            unnest(words) AS word, generate_subscripts(words, 1) AS first
        FROM texts)
),
item_windows AS (
    SELECT id AS item_id, len(ahead) AS size, ahead AS passage
    FROM places
    WHERE NOT is_document AND len(ahead) = least(n_words, 10)
),
document_windows AS (
    SELECT text_no, first, size, ahead[1:size] AS passage
    FROM places, (SELECT DISTINCT size FROM item_windows)
    WHERE is_document
),
hits AS (
    SELECT text_no, count(DISTINCT word_no) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT text_no, item_id, unnest(range(first, first + size)) AS word_no
        FROM document_windows JOIN item_windows USING (size, passage))
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE is_document
