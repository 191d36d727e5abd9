WITH declared(dataset, i, column_name, declared_type) AS (VALUES
    ('products', 1, 'sku', 'string'), ('products', 2, 'name', 'string'),
    ('products', 3, 'customer_review_average', 'double'),
    ('products', 4, 'customer_review_count', 'int'), ('products', 5, 'regular_price', 'double'),
    ('products', 6, 'category_path', 'string'), ('products', 7, 'url', 'string'),
    ('reviews', 1, 'review_id', 'bigint'), ('reviews', 2, 'product_sku', 'string'),
    ('reviews', 3, 'review_title', 'string'), ('reviews', 4, 'review_comment', 'string'),
    ('reviews', 5, 'review_rating', 'double'), ('reviews', 6, 'reviewer_name', 'string'),
    ('reviews', 7, 'submission_time', 'string')
), inferred AS (
    SELECT dataset, column_name, count(fields[i]) AS filled,
        CASE filled WHEN 0 THEN 'string' WHEN count(wholes[i]) THEN 'bigint'
            WHEN count(decimals[i]) THEN 'double' ELSE 'string' END AS inferred_type,
        declared_type
    FROM declared LEFT JOIN ${csv_records} USING (dataset)
    GROUP BY dataset, column_name, declared_type
)
SELECT *, (declared_type <> 'string' AND inferred_type = 'string')
    OR (declared_type IN ('int', 'bigint') AND inferred_type = 'double') AS drifted
FROM inferred
