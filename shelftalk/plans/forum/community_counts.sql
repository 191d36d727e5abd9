SELECT coalesce(p.subreddit, t.subreddit) AS subreddit, t.subreddit IS NOT NULL AS targeted,
    count(id) AS posts, count(*) FILTER (num_comments > 0) AS posts_with_comments,
    if(t.subreddit IS NOT NULL, least(count(id), 5000), 0) AS harvested
FROM ${current_posts} p FULL JOIN communities t ON p.subreddit = t.subreddit
GROUP BY p.subreddit, t.subreddit
