WITH marked AS (
    SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY submission_id ORDER BY created_utc)
        > 1800 AS after_break
    FROM (SELECT DISTINCT * FROM comment_feed)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_break) OVER (PARTITION BY submission_id ORDER BY created_utc) AS n
    FROM marked
)
SELECT submission_id, min(created_utc) AS first_utc, max(created_utc) AS last_utc,
    count(*) AS comments, count(parent_id) AS replies,
    coalesce(sum(score), 0)::BIGINT AS total_score
FROM numbered GROUP BY submission_id, n
