-- The entries of the latest snapshot of each thread, placeholders included.
WITH latest AS (
    SELECT * FROM threads
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY fetched_at DESC) = 1
)
SELECT submission_id, entry_no, entry.*
FROM (
    SELECT submission_id, generate_subscripts(comments, 1) AS entry_no, unnest(comments) AS entry
    FROM latest)
