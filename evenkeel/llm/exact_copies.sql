SELECT
    doc_id,
    max(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
