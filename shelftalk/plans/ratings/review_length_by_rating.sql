SELECT review_rating, count(*) AS reviews, count(*) FILTER (review_length = 0) AS empty_reviews,
    avg(review_length) AS mean_length, quantile_cont(review_length, 0.25) AS p25,
    quantile_cont(review_length, 0.5) AS p50, quantile_cont(review_length, 0.75) AS p75,
    max(review_length) AS max_length
FROM ${clean_reviews} GROUP BY review_rating
