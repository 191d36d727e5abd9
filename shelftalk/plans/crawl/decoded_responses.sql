-- Every response of both sources with its error class, declared totals and items.
WITH landed AS (
    SELECT 'products' AS source, * FROM product_responses
    UNION ALL
    SELECT 'reviews', * FROM review_responses
), parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM landed
)
SELECT * EXCLUDE doc,
    CASE WHEN error IN ('connection', 'timeout') THEN error
        WHEN error IS NOT NULL THEN 'request'
        WHEN status BETWEEN 400 AND 599 THEN 'http'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc, '$.' || source) IS DISTINCT FROM 'ARRAY' THEN 'missing_items'
    END AS error_class,
    coalesce(TRY_CAST(doc ->> '$.total' AS BIGINT), 0) AS total,
    coalesce(TRY_CAST(doc ->> '$.totalPages' AS INTEGER), 1) AS total_pages,
    if(source = 'products', json_extract(doc, '$.products[*]'), json_extract(doc, '$.reviews[*]'))
        AS entries
FROM parsed
