WITH reviews_raw AS ${extract_reviews}, products_raw AS ${extract_products}
SELECT * FROM ${clean_reviews}
