WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, row_number() OVER () AS line, text FROM documents
    UNION ALL
    SELECT 'item', item_id, NULL, text FROM benchmark
),
split AS (
    SELECT kind, id, line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
items AS (
    SELECT id, words, least(len(words), 10) AS width FROM split WHERE kind = 'item' AND len(words) > 0
),
item_windows AS (
    SELECT id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items
),
document_windows AS (
    SELECT line, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM items)
    WHERE kind = 'document'
),
hit_words AS (
    SELECT line, id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM document_windows JOIN item_windows USING (phrase)
),
hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words
    GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.line IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON split.line = hits.line
WHERE kind = 'document'
