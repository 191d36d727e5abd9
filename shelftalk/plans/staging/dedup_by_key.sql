SELECT * FROM reviews_raw
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY product_sku, review_title, review_comment, review_rating, reviewer_name,
        submission_time) = 1
