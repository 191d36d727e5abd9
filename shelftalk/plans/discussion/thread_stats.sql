SELECT id, subreddit, num_comments, count(position) AS landed,
    count(*) FILTER (depth = 1) AS top_level,
    count(DISTINCT nullif(c.author, '[deleted]')) AS participants,
    coalesce(max(depth), 0) AS max_depth,
    (SELECT count(*) FROM ${current_entries} e WHERE e.submission_id = id AND kind = 'more')
        AS placeholders,
    min(c.created_utc) - p.created_utc AS first_comment_seconds
FROM ${current_posts} p LEFT JOIN ${flatten_comments} c ON submission_id = id
GROUP BY id, subreddit, num_comments, p.created_utc
