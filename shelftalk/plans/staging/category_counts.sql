SELECT category_path, count(*) AS products,
    row_number() OVER (ORDER BY count(*) DESC, category_path)::INTEGER AS position
FROM products_raw GROUP BY category_path
