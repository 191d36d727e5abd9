-- The comments of the latest threads with their position, and their parent's id and author.
WITH placed AS (
    SELECT comment_id, submission_id, coalesce(author, '[deleted]') AS author, body AS body_raw,
        regexp_replace(body, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS body_cleaned_basic,
        score, created_utc,
        row_number() OVER (
            PARTITION BY submission_id ORDER BY len(tree_path), tree_path, entry_no)::INTEGER
            AS position,
        len(tree_path)::INTEGER AS depth, tree_path
    FROM ${current_entries} WHERE kind IS DISTINCT FROM 'more' AND len(tree_path) > 0
), parents AS (
    SELECT * FROM placed
    QUALIFY position = min(position) OVER (PARTITION BY submission_id, tree_path)
)
SELECT c.* EXCLUDE tree_path, p.comment_id AS parent_id, p.author AS parent_author
FROM placed c
LEFT JOIN parents p ON p.submission_id = c.submission_id AND p.tree_path = c.tree_path[:-2]
