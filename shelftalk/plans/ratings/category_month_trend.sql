WITH dated AS (
    SELECT main_category, date_trunc('month', submission_time)::DATE AS month_start, review_rating
    FROM ${clean_reviews} WHERE submission_time IS NOT NULL
), calendar AS (
    SELECT main_category,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS m
    FROM dated GROUP BY main_category
), monthly AS (
    SELECT c.main_category, m AS month_start, count(d.month_start) AS reviews,
        avg(review_rating) AS avg_rating
    FROM calendar c
    LEFT JOIN dated d ON d.main_category IS NOT DISTINCT FROM c.main_category AND d.month_start = m
    GROUP BY c.main_category, m
)
SELECT *, lag(reviews) OVER w AS previous_reviews, lag(avg_rating) OVER w AS previous_avg_rating,
    sum(reviews) OVER w::BIGINT AS cumulative_reviews
FROM monthly WINDOW w AS (PARTITION BY main_category ORDER BY month_start)
