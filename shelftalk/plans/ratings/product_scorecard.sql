SELECT product_sku, name, main_category, count(*) AS reviews, avg(review_rating) AS avg_rating,
    count(*) FILTER (review_rating = 1) AS stars_1, count(*) FILTER (review_rating = 2) AS stars_2,
    count(*) FILTER (review_rating = 3) AS stars_3, count(*) FILTER (review_rating = 4) AS stars_4,
    count(*) FILTER (review_rating = 5) AS stars_5,
    count(DISTINCT nullif(reviewer_name, 'anonymous')) AS reviewers,
    avg(review_length) AS avg_length, min(submission_time) AS first_review,
    max(submission_time) AS last_review
FROM ${clean_reviews} GROUP BY product_sku, name, main_category
