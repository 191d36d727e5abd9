WITH collected AS (
    SELECT product_sku, count(*) AS n, avg(review_rating) AS collected_average
    FROM ${clean_reviews} WHERE product_sku IS NOT NULL GROUP BY product_sku
)
SELECT coalesce(p.sku, product_sku) AS sku,
    CASE WHEN n IS NULL THEN 'no_reviews' WHEN p.sku IS NULL THEN 'no_product' ELSE 'matched' END
        AS status,
    customer_review_count AS declared_count, coalesce(n, 0) AS collected_count,
    customer_review_count - coalesce(n, 0) AS missing_reviews,
    customer_review_average AS declared_average, collected_average
FROM ${unique_products} p FULL JOIN collected ON p.sku = product_sku
