WITH sided AS MATERIALIZED (
    SELECT product_sku, if(review_rating >= 4, 'high', 'low') AS side, review_id, review_comment,
        list_distinct(regexp_extract_all(review_comment, '[\pL\pN]+')) AS words
    FROM ${clean_reviews}
    WHERE review_id IS NOT NULL AND product_sku IS NOT NULL AND review_rating IN (1, 2, 4, 5)
        AND len(words) > 0
), compared AS (
    SELECT own.review_id,
        round(avg(len(list_intersect(own.words, other.words))
            / sqrt(len(own.words) * len(other.words))), 9) AS typicality
    FROM sided own JOIN sided other USING (product_sku, side)
    WHERE own.review_id <> other.review_id
    GROUP BY own.review_id
)
SELECT product_sku, side, count(*) OVER (PARTITION BY product_sku, side) AS reviews, review_id,
    review_comment, typicality
FROM sided LEFT JOIN compared USING (review_id)
QUALIFY row_number() OVER (PARTITION BY product_sku, side ORDER BY typicality DESC, review_id) = 1
