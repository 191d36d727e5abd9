SELECT review_id, product_sku, submission_time, row_number() OVER so_far AS review_no,
    avg(review_rating) OVER so_far AS running_avg, count(*) OVER recent AS reviews_30d,
    avg(review_rating) OVER recent AS avg_30d
FROM ${clean_reviews}
WHERE review_id IS NOT NULL AND product_sku IS NOT NULL AND submission_time IS NOT NULL
    AND review_rating IS NOT NULL
WINDOW so_far AS (PARTITION BY product_sku ORDER BY submission_time, review_id),
    recent AS (PARTITION BY product_sku ORDER BY submission_time
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND CURRENT ROW)
