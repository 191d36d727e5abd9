WITH named AS (
    SELECT *, count(main_category) OVER (PARTITION BY reviewer_name, main_category) AS in_category,
        count(submission_time) OVER (PARTITION BY reviewer_name, submission_time::DATE) AS on_day
    FROM ${clean_reviews} WHERE reviewer_name <> 'anonymous'
)
SELECT reviewer_name, count(*) AS reviews, count(DISTINCT product_sku) AS products,
    avg(review_rating) AS avg_rating,
    first(main_category ORDER BY in_category DESC, main_category) AS top_category,
    min(submission_time) AS first_review, max(submission_time) AS last_review,
    max(on_day) AS max_daily_reviews
FROM named GROUP BY reviewer_name
