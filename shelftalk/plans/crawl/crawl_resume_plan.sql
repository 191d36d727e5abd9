WITH listings AS (
    SELECT 'products' AS source, request_key FROM product_responses
    UNION
    SELECT 'reviews', sku FROM ${extract_products} WHERE sku NOT IN ('', '0')
), unfinished AS (
    SELECT source, request_key, (coalesce(valid_pages, 0) + 1)::INTEGER AS page
    FROM listings LEFT JOIN ${listing_progress} USING (source, request_key)
    WHERE finished IS NOT TRUE
)
SELECT source, request_key, page AS next_page, count(response_id) AS attempts,
    coalesce(arg_max(error_class, response_id), 'not_landed') AS reason
FROM unfinished LEFT JOIN ${decoded_responses} USING (source, request_key, page)
GROUP BY source, request_key, page
