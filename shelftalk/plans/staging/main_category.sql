SELECT sku, category_path, string_split(category_path, ', ')[3] AS main_category FROM products_raw
