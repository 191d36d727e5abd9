-- The products of every good response, with the ids of their categories.
SELECT request_key, page, pos, response_id, item ->> '$.sku' AS sku, item ->> '$.name' AS name,
    TRY_CAST(item ->> '$.customerReviewAverage' AS DOUBLE) AS customer_review_average,
    TRY_CAST(trunc(TRY_CAST(item ->> '$.customerReviewCount' AS DOUBLE)) AS INTEGER)
        AS customer_review_count,
    TRY_CAST(item ->> '$.regularPrice' AS DOUBLE) AS regular_price,
    coalesce(array_to_string(
        [n FOR n IN json_extract_string(item, '$.categoryPath[*].name') IF n <> ''], ', '), '')
        AS category_path,
    item ->> '$.url' AS url, valid,
    json_extract_string(item, '$.categoryPath[*].id') AS category_ids
FROM ${landed_items} WHERE source = 'products'
