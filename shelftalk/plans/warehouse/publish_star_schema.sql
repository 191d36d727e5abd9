SELECT review_id, dense_rank() OVER (ORDER BY product_sku NULLS FIRST) AS product_key,
    dense_rank() OVER (ORDER BY reviewer_name) AS reviewer_key,
    coalesce(strftime(submission_time, '%Y%m%d')::INTEGER, 0) AS date_key,
    review_rating, review_length, product_sku, name, main_category, reviewer_name,
    submission_time::DATE AS review_date, quarter(submission_time)::INTEGER AS review_quarter
FROM ${clean_reviews}
