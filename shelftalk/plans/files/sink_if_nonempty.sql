SELECT * REPLACE (
    nullif(name, '') AS name, nullif(category_path, '') AS category_path, nullif(url, '') AS url,
    nullif(main_category, '') AS main_category)
FROM ${unique_products}
