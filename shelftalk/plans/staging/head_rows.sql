SELECT *, row_number() OVER (
    ORDER BY review_id, product_sku, review_title, review_comment, review_rating, reviewer_name,
        submission_time)::INTEGER AS position
FROM reviews_raw QUALIFY position <= 7
