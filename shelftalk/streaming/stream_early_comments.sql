SELECT DISTINCT comment_id, submission_id, p.created_utc AS post_created_utc,
    c.created_utc - p.created_utc AS delay_seconds, c.subreddit,
    coalesce(c.author, '[deleted]') AS author, c.score
FROM comment_feed c JOIN posts_landed p ON submission_id = id
WHERE c.created_utc - p.created_utc BETWEEN 0 AND 86400
