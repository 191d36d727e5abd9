SELECT review_id, first_value(review_id) OVER w AS original_id, reviewer_name, product_sku,
    product_sku IS NOT DISTINCT FROM first_value(product_sku) OVER w AS same_product,
    count(*) OVER (PARTITION BY reviewer_name, review_comment) AS group_size
FROM ${clean_reviews}
WHERE review_id IS NOT NULL AND reviewer_name <> 'anonymous' AND review_comment <> ''
WINDOW w AS (PARTITION BY reviewer_name, review_comment ORDER BY submission_time, review_id)
QUALIFY row_number() OVER w > 1
