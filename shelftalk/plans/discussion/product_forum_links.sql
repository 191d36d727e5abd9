WITH mentions AS (
    SELECT id, subreddit, score, url FROM ${current_posts}
    UNION
    SELECT id, subreddit, score, unnest(regexp_split_to_array(selftext, '[\s\v\x1c-\x1f\x85\pZ]+'))
    FROM ${current_posts}
), linked AS (
    SELECT sku, count(*) AS posts, count(DISTINCT subreddit) AS communities,
        coalesce(sum(score), 0)::BIGINT AS total_score
    FROM ${unique_products} JOIN mentions USING (url) WHERE url <> '' GROUP BY sku
)
SELECT linked.*, count(product_sku) AS reviews, avg(review_rating) AS avg_rating
FROM linked LEFT JOIN ${clean_reviews} ON product_sku = sku GROUP BY ALL
