WITH products AS (
    SELECT category,
        row_number() OVER (PARTITION BY category ORDER BY request_key, page, pos)::INTEGER
            AS product_no,
        * EXCLUDE (category, request_key, page, pos)
    FROM ${category_products} WHERE customer_review_count > 0
    QUALIFY product_no <= 2
)
SELECT category, products.* EXCLUDE category, position AS review_no, review_id, review_title,
    review_comment, review_rating, display_name, submission_time
FROM categories LEFT JOIN products USING (category)
LEFT JOIN ${first_n_per_parent} ON request_key = sku
