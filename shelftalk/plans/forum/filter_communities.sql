SELECT * FROM ${current_posts} WHERE subreddit IN (SELECT subreddit FROM communities)
