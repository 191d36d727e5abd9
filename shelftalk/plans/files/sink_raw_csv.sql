SELECT * REPLACE (
    nullif(sku, '') AS sku, nullif(name, '') AS name, nullif(category_path, '') AS category_path,
    nullif(url, '') AS url)
FROM products_raw
