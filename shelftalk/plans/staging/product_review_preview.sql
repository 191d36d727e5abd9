SELECT row_number() OVER (ORDER BY submission_time DESC NULLS LAST, review_id)::INTEGER AS position,
    review_id, submission_time, reviewer_name, review_rating, review_title,
    left(review_comment, 150) || '...' AS comment_preview
FROM ${clean_reviews} WHERE product_sku = ${sku}
QUALIFY position <= 10
