WITH kept AS (
    SELECT r.*, p.* EXCLUDE sku
    FROM ${typed_reviews} r LEFT JOIN products_raw p ON r.product_sku = p.sku
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY product_sku, review_title, review_comment, review_rating, reviewer_name,
            submission_time, name, customer_review_average, customer_review_count, regular_price,
            category_path, url) = 1
), normalized AS (
    SELECT * REPLACE (
        lower(trim(name, ' ')) AS name,
        lower(trim(coalesce(review_title, ''), ' ')) AS review_title,
        lower(trim(coalesce(review_comment, ''), ' ')) AS review_comment,
        lower(trim(coalesce(reviewer_name, ''), ' ')) AS reviewer_name)
    FROM kept
)
SELECT product_sku, name, string_split(category_path, ', ')[3] AS main_category, category_path,
    if(NOT isnan(regular_price), regular_price, 0) AS regular_price, review_id,
    if(reviewer_name IN ('', 'n/a', 'null'), 'anonymous', reviewer_name) AS reviewer_name,
    review_title, review_comment, whole_rating AS review_rating,
    length(review_comment)::INTEGER AS review_length,
    if(NOT isnan(customer_review_average), customer_review_average, 0) AS customer_review_average,
    coalesce(customer_review_count, 0) AS customer_review_count,
    parsed_time AS submission_time, year(parsed_time)::INTEGER AS review_year,
    month(parsed_time)::INTEGER AS review_month,
    (dayofweek(parsed_time) + 1)::INTEGER AS review_day_of_week,
    day(parsed_time)::INTEGER AS review_day_of_month, url
FROM normalized
