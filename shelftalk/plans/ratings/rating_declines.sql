WITH rated AS (
    SELECT product_sku, submission_time::DATE AS day, review_rating
    FROM ${clean_reviews}
    WHERE product_sku IS NOT NULL AND submission_time IS NOT NULL AND review_rating BETWEEN 1 AND 5
), splits AS (
    SELECT DISTINCT product_sku, day AS decline_date,
        count(*) OVER earlier AS ratings_before, count(*) OVER later AS ratings_after,
        sum(review_rating) OVER earlier AS sum_before, sum(review_rating) OVER later AS sum_after
    FROM rated
    WINDOW earlier AS (
            PARTITION BY product_sku ORDER BY day GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY product_sku ORDER BY day DESC)
)
SELECT product_sku, decline_date, ratings_before, ratings_after,
    sum_before / ratings_before AS avg_before, sum_after / ratings_after AS avg_after,
    (avg_before - avg_after) * sqrt(ratings_before * ratings_after / (ratings_before + ratings_after))
        AS strength
FROM splits
WHERE least(ratings_before, ratings_after) >= 5
    AND sum_after * ratings_before < sum_before * ratings_after
QUALIFY row_number() OVER (
    PARTITION BY product_sku ORDER BY round(strength, 9) DESC, decline_date) = 1
