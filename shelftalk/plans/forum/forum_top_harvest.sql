SELECT p.subreddit, id, post_rank, title, p.created_utc, p.author, selftext_cleaned_basic, position,
    comment_id, c.author AS comment_author, body_cleaned_basic
FROM ${forum_top_posts} p LEFT JOIN ${forum_top_comments} c ON submission_id = id
