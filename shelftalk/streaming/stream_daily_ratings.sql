SELECT parsed_time::DATE AS review_date, main_category, count(*) AS reviews,
    count(*) FILTER (whole_rating IN (1, 2)) AS low_reviews, avg(whole_rating) AS avg_rating
FROM (SELECT DISTINCT * FROM ${typed_reviews}) LEFT JOIN ${unique_products} ON product_sku = sku
WHERE parsed_time IS NOT NULL GROUP BY ALL
