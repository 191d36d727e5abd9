WITH RECURSIVE feed AS (
    SELECT DISTINCT comment_id, submission_id, parent_id FROM comment_feed
), rooted(comment_id, submission_id, chain) AS (
    SELECT comment_id, submission_id, [comment_id] FROM feed WHERE parent_id IS NULL
    UNION ALL
    SELECT f.comment_id, f.submission_id, list_append(chain, f.comment_id)
    FROM feed f JOIN rooted r ON f.parent_id = r.comment_id AND f.submission_id = r.submission_id
), below AS (
    SELECT comment_id, count(*) - 1 AS descendants
    FROM (SELECT unnest(chain) AS comment_id FROM rooted) GROUP BY comment_id
)
SELECT comment_id, feed.submission_id, chain[1] AS root_id, len(chain)::INTEGER AS depth,
    descendants
FROM feed LEFT JOIN rooted USING (comment_id) LEFT JOIN below USING (comment_id)
