WITH products AS (
    SELECT * EXCLUDE (request_key, page, pos) FROM ${filter_category_in}
    WHERE customer_review_count > 0
), counted AS (
    SELECT product_sku AS sku, count(*) AS reviews FROM ${scan_review_pages}
    WHERE request_key IN (SELECT sku FROM products WHERE sku NOT IN ('', '0'))
    GROUP BY product_sku
)
SELECT products.*, coalesce(reviews, 0) AS reviews FROM products LEFT JOIN counted USING (sku)
