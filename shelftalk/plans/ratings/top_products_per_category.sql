WITH rated AS (
    SELECT *, avg(review_rating) OVER (PARTITION BY main_category) AS mean
    FROM ${clean_reviews} WHERE main_category IS NOT NULL AND review_rating IS NOT NULL
), scored AS (
    SELECT main_category, product_sku, name, count(*) AS ratings, avg(review_rating) AS avg_rating,
        (sum(review_rating) + 10 * min(mean)) / (count(*) + 10) AS score
    FROM rated GROUP BY main_category, product_sku, name
)
SELECT main_category, row_number() OVER (
        PARTITION BY main_category
        ORDER BY round(score, 9) DESC, ratings DESC, product_sku)::INTEGER
        AS position,
    * EXCLUDE main_category
FROM scored QUALIFY position <= 10
