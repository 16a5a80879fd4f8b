WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, row_number() OVER () AS text_no,
           regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id, text_no,
           string_agg(word, ' ') OVER (PARTITION BY text_no ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM placed
    QUALIFY place >= 5
), items AS (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS item_shingles FROM shingles WHERE is_item
)
SELECT docs.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles, item_shingles,
       count(*) / item_shingles AS containment
FROM shingles AS docs JOIN items USING (shingle)
WHERE NOT docs.is_item
GROUP BY docs.id, docs.text_no, items.id, items.text_no, item_shingles
HAVING containment >= 0.8
