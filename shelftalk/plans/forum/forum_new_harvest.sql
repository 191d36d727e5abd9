SELECT p.subreddit, id, post_rank, p.title, p.created_utc, p.author, selftext_cleaned_basic,
    position, comment_id, c.author AS comment_author, body_cleaned_basic
FROM ${project_posts} p JOIN ${newest_posts} USING (id)
LEFT JOIN (SELECT * FROM ${comments_for_posts} WHERE position <= 5) c ON submission_id = id
