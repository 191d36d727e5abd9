WITH filled AS (
    SELECT 'reviews_raw' AS table_name, (SELECT count(*) FROM reviews_raw) AS row_count, *
    FROM (SELECT count(COLUMNS(*)) FROM reviews_raw) UNPIVOT (n FOR column_name IN (*))
    UNION ALL
    SELECT 'products_raw', (SELECT count(*) FROM products_raw), *
    FROM (SELECT count(COLUMNS(*)) FROM products_raw) UNPIVOT (n FOR column_name IN (*))
), described AS (
    SELECT * FROM ${describe_numeric}
    UNION ALL
    SELECT 'review_rating', count(*), avg(review_rating), stddev_samp(review_rating),
        min(review_rating), max(review_rating)
    FROM reviews_raw WHERE isfinite(review_rating)
)
SELECT table_name, column_name, row_count, row_count - n AS null_count,
    value_count, mean, stddev, min_value, max_value
FROM filled LEFT JOIN described USING (column_name)
