-- uses: load_properties
-- DuckDB's edit distance counts bytes, so each pair's code points first become single bytes.
WITH pairs AS (
    SELECT
        offered.property_id AS property_title, known.property_id, known.id,
        list_transform([offered.property_id, known.property_id], lambda title:
            translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS texts,
        list_distinct(regexp_extract_all(texts[1] || texts[2], '(?s).')) AS alphabet,
        list_transform(texts, lambda text: array_to_string(list_transform(
            regexp_extract_all(text, '(?s).'),
            lambda letter: chr(list_position(alphabet, letter))), '')) AS coded
    FROM load_properties AS offered
    JOIN stored_properties AS known
        ON offered.zip_code = known.zip_code
        AND nullif(regexp_extract(offered.property_id, '[0-9]+'), '')
            = regexp_extract(known.property_id, '[0-9]+')
    WHERE offered.property_id NOT IN (SELECT property_id FROM stored_properties)
)
SELECT property_title, property_id, levenshtein(coded[1], coded[2])::INTEGER AS distance
FROM pairs
WHERE distance <= 5
QUALIFY row_number() OVER (PARTITION BY property_title ORDER BY distance, id) = 1
