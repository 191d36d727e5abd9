SELECT p.subreddit, id, post_rank, left(title, 50) || '...' AS title_preview, url, p.score,
    num_comments, coalesce(nullif(left(selftext, 200), ''), '[No selftext]') AS selftext_preview,
    position, c.author AS comment_author, left(body_raw, 150) || '...' AS comment_preview
FROM ${hot_posts} p
LEFT JOIN (SELECT * FROM ${comments_for_posts} WHERE position <= 2) c ON submission_id = id
