WITH banded AS (
    SELECT sku, main_category, regular_price, (1 + 4
        * (rank() OVER (PARTITION BY main_category ORDER BY regular_price) - 1)
        // count(*) OVER (PARTITION BY main_category))::INTEGER AS band
    FROM ${unique_products} WHERE main_category IS NOT NULL AND regular_price > 0
)
SELECT p.main_category, band, count(DISTINCT sku) AS products, min(p.regular_price) AS min_price,
    max(p.regular_price) AS max_price, count(product_sku) AS reviews,
    avg(review_rating) AS avg_rating
FROM banded p LEFT JOIN ${clean_reviews} ON product_sku = sku
GROUP BY p.main_category, band
