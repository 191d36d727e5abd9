SELECT * REPLACE (
    if(NOT isnan(customer_review_average), customer_review_average, 0) AS customer_review_average,
    coalesce(customer_review_count, 0) AS customer_review_count,
    if(NOT isnan(regular_price), regular_price, 0) AS regular_price)
FROM products_raw
