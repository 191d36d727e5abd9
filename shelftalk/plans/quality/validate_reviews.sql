WITH checked AS (
    SELECT * EXCLUDE (parsed_time, whole_rating), concat_ws(',',
        if(review_id IS NULL, 'missing_id', NULL),
        if(count(review_id) OVER (PARTITION BY review_id) > 1, 'repeated_id', NULL),
        CASE WHEN coalesce(product_sku, '') IN ('', '0') THEN 'missing_sku'
            WHEN product_sku NOT IN ${distinct_keys} THEN 'unknown_sku' END,
        if(review_rating IN (1, 2, 3, 4, 5), NULL, 'bad_rating'),
        if(parsed_time IS NULL, 'bad_time', NULL)) AS problems
    FROM ${typed_reviews}
)
SELECT * FROM checked WHERE problems <> ''
