SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256,
       coalesce(keep_id >= (SELECT (min(doc_id)::HUGEINT + max(doc_id)) >> 1 FROM documents), false) AS in_history
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
