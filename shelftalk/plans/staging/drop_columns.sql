WITH details AS (
    SELECT * FROM products_raw
    QUALIFY row_number() OVER (
        PARTITION BY sku
        ORDER BY name, customer_review_average, customer_review_count, regular_price,
            category_path, url) = 1
)
SELECT * EXCLUDE sku REPLACE (lower(trim(name, ' ')) AS name),
    string_split(category_path, ', ')[3] AS main_category
FROM reviews_raw LEFT JOIN details ON product_sku = sku
