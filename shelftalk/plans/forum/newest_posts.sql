SELECT *,
    row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id)::INTEGER AS post_rank
FROM ${filter_communities} QUALIFY post_rank <= 100
