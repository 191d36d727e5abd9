SELECT grouping(main_category, review_year, review_day_of_week)::INTEGER AS rolled_up,
    main_category, review_year, review_day_of_week, count(*) AS reviews,
    count(*) FILTER (reviewer_name = 'anonymous') AS anonymous_reviews,
    count(DISTINCT product_sku) AS products, avg(review_rating) AS avg_rating,
    avg(review_length) AS avg_length
FROM ${clean_reviews}
GROUP BY CUBE (main_category, review_year, review_day_of_week) HAVING count(*) > 0
