SELECT * FROM products_raw WHERE sku NOT IN ('', '0')
