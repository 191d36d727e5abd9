SELECT * FROM reviews_raw WHERE product_sku = ${sku}
