SELECT sku, main_category,
    coalesce(p.regular_price, if(main_category IS NULL, NULL, median(p.regular_price) OVER w),
        median(p.regular_price) OVER (), 0) AS regular_price,
    p.regular_price IS NULL AS price_imputed,
    coalesce(p.customer_review_average,
        if(main_category IS NULL, NULL, avg(p.customer_review_average) OVER w),
        avg(p.customer_review_average) OVER (), 0) AS customer_review_average,
    p.customer_review_average IS NULL AS average_imputed
FROM ${unique_products} p
WINDOW w AS (PARTITION BY main_category)
