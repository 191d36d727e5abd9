WITH reviewed AS (
    SELECT reviewer_name, product_sku, count(*) OVER (PARTITION BY product_sku) AS people
    FROM ${clean_reviews} WHERE reviewer_name <> 'anonymous' AND product_sku IS NOT NULL
    GROUP BY reviewer_name, product_sku
)
SELECT a.product_sku,
    row_number() OVER (PARTITION BY a.product_sku ORDER BY count(*) DESC, b.product_sku)::INTEGER
        AS position,
    b.product_sku AS other_sku, count(*) AS shared,
    count(*) / (a.people + b.people - count(*)) AS jaccard
FROM reviewed a
JOIN reviewed b ON a.reviewer_name = b.reviewer_name AND a.product_sku <> b.product_sku
GROUP BY a.product_sku, b.product_sku, a.people, b.people HAVING count(*) >= 2
QUALIFY position <= 5
