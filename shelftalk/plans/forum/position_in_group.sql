SELECT *,
    row_number() OVER (PARTITION BY submission_id ORDER BY created_utc, comment_id) AS position
FROM (SELECT DISTINCT submission_id, created_utc, comment_id FROM comment_feed)
