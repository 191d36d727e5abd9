WITH uses AS (
    SELECT product_sku, word, count(*) AS occurrences,
        count(*) OVER (PARTITION BY word) AS products_with_word
    FROM (
        SELECT product_sku, unnest(regexp_extract_all(review_comment, '[\pL\pN]+')) AS word
        FROM ${clean_reviews} WHERE product_sku IS NOT NULL)
    GROUP BY product_sku, word
), weighted AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT product_sku) FROM uses) / products_with_word)
        AS weight
    FROM uses
)
SELECT product_sku,
    row_number() OVER (PARTITION BY product_sku ORDER BY round(weight, 9) DESC, word)::INTEGER
        AS position,
    * EXCLUDE product_sku
FROM weighted QUALIFY position <= 5
