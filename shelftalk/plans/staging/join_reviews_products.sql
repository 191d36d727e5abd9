SELECT * FROM reviews_raw LEFT JOIN products_raw ON product_sku = sku
