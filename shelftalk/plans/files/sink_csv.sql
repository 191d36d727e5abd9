SELECT * REPLACE (
    nullif(product_sku, '') AS product_sku, nullif(name, '') AS name,
    nullif(main_category, '') AS main_category, nullif(category_path, '') AS category_path,
    nullif(review_title, '') AS review_title, nullif(review_comment, '') AS review_comment,
    nullif(url, '') AS url)
FROM ${clean_reviews}
