-- The current posts and their comments as one table; the author is null if deleted.
SELECT subreddit, nullif(author, '[deleted]') AS author, score, created_utc, true AS is_post
FROM ${current_posts}
UNION ALL
SELECT subreddit, nullif(c.author, '[deleted]'), c.score, c.created_utc, false
FROM ${flatten_comments} c JOIN ${current_posts} ON submission_id = id
