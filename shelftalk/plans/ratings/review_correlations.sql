WITH measures(i, measure) AS (VALUES
    (1, 'customer_review_average'), (2, 'customer_review_count'), (3, 'regular_price'),
    (4, 'review_length'), (5, 'review_rating')
), measured AS (
    SELECT [nullif(customer_review_average, 0), nullif(customer_review_count, 0),
        nullif(regular_price, 0), review_length, review_rating]::DOUBLE[] AS v
    FROM ${clean_reviews}
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(v) AS reviews,
    if(count(DISTINCT v[a.i]) > 1 AND count(DISTINCT v[b.i]) > 1, corr(v[a.i], v[b.i]), NULL)
        AS correlation
FROM measures a JOIN measures b ON a.i < b.i
LEFT JOIN measured ON isfinite(v[a.i]) AND isfinite(v[b.i])
GROUP BY a.measure, b.measure
