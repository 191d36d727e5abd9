SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY hot_rank, id)::INTEGER AS post_rank
FROM ${filter_communities} QUALIFY post_rank <= 5
