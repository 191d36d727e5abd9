WITH daily AS (
    SELECT product_sku, submission_time::DATE AS review_date, count(*) AS reviews,
        avg(review_rating) AS avg_rating
    FROM ${clean_reviews} WHERE product_sku IS NOT NULL AND submission_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT product_sku, review_date, reviews, (
            SELECT coalesce(sum(e.reviews), 0)::BIGINT FROM daily e
            WHERE e.product_sku = d.product_sku AND d.review_date - e.review_date BETWEEN 1 AND 28
        ) AS prior_reviews, avg_rating
    FROM daily d WHERE reviews >= 5
)
SELECT * FROM compared WHERE 28 * reviews >= 5 * prior_reviews
