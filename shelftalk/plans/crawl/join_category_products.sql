WITH products AS (
    SELECT category, sku, first(name ORDER BY request_key, page, pos) AS name
    FROM ${category_products} GROUP BY category, sku
)
SELECT products.*, page, pos, review_id, review_rating
FROM products LEFT JOIN ${scan_review_pages} ON request_key = sku
