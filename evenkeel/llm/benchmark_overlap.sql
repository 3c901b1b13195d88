WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start, unnest(
        list_transform(range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' '))
    ) AS phrase
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT doc.id AS doc_id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(found.n_hit, 0) AS n_hit,
    coalesce(found.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    found.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN found ON id = found.doc_id
WHERE NOT is_item
