WITH measured AS (
    SELECT * FROM (
        SELECT customer_review_average, customer_review_count::DOUBLE AS customer_review_count,
            regular_price
        FROM products_raw
    ) UNPIVOT (v FOR column_name IN (*))
    WHERE isfinite(v)
)
SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS stddev,
    min(v) AS min_value, max(v) AS max_value
FROM unnest(['customer_review_average', 'customer_review_count', 'regular_price']) t(column_name)
LEFT JOIN measured USING (column_name)
GROUP BY column_name
