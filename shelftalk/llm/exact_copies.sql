SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY normalized) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       sha256(normalized) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalized
    FROM documents
)
WINDOW ranked AS (PARTITION BY normalized ORDER BY code_points DESC, doc_id NULLS LAST)
