SELECT product_sku, count(*) AS reviews,
    row_number() OVER (ORDER BY count(*) DESC, product_sku)::INTEGER AS position
FROM reviews_raw GROUP BY product_sku
