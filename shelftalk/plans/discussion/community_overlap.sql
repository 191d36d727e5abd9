WITH members AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS n
    FROM ${contributions} WHERE author IS NOT NULL GROUP BY subreddit, author
)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, a.n AS members_a, b.n AS members_b,
    count(*) AS shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.n, b.n
