WITH reviews_raw AS (SELECT * EXCLUDE malformed FROM ${scan_review_csv}),
products_raw AS ${scan_product_csv}
SELECT * FROM ${clean_reviews}
