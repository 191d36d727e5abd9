SELECT * EXCLUDE (request_key, page, pos) FROM ${filter_category_in}
WHERE customer_review_count > 0
