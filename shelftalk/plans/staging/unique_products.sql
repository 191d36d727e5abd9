WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS source_rows
    FROM ${filter_valid_key}
    QUALIFY row_number() OVER (
        PARTITION BY sku
        ORDER BY name, customer_review_average, customer_review_count, regular_price,
            category_path, url) = 1
)
SELECT sku, name,
    if(isnan(customer_review_average), NULL, customer_review_average) AS customer_review_average,
    customer_review_count, if(isnan(regular_price), NULL, regular_price) AS regular_price,
    category_path, url, string_split(category_path, ', ')[3] AS main_category, source_rows
FROM kept
