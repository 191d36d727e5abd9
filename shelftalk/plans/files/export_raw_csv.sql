SELECT review_id, nullif(COLUMNS('product_sku|review_title|review_comment'), '') AS '\0',
    review_rating, nullif(COLUMNS('reviewer_name|submission_time'), '') AS '\0'
FROM reviews_raw
