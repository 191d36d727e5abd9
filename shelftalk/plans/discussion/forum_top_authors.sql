WITH totals AS (
    SELECT subreddit, author, count(*) FILTER (is_post) AS posts,
        count(*) FILTER (NOT is_post) AS comments, coalesce(sum(score), 0)::BIGINT AS total_score
    FROM ${contributions} WHERE author IS NOT NULL GROUP BY subreddit, author
)
SELECT subreddit,
    row_number() OVER (PARTITION BY subreddit ORDER BY total_score DESC, author)::INTEGER
        AS position,
    * EXCLUDE subreddit
FROM totals QUALIFY position <= 10
