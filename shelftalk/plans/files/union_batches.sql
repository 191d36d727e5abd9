SELECT * FROM products_raw UNION ALL SELECT * FROM ${scan_product_csv}
