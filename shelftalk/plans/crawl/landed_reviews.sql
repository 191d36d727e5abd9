-- The reviews of every good response.
SELECT request_key, page, pos, TRY_CAST(item ->> '$.id' AS BIGINT) AS review_id,
    item ->> '$.sku' AS product_sku, item ->> '$.title' AS review_title,
    item ->> '$.comment' AS review_comment,
    TRY_CAST(item ->> '$.rating' AS DOUBLE) AS review_rating,
    if(json_exists(item, '$.reviewer.name'), item ->> '$.reviewer.name', 'N/A') AS reviewer_name,
    item ->> '$.submissionTime' AS submission_time,
    CASE WHEN json_exists(item, '$.reviewer.name') THEN item ->> '$.reviewer.name'
        WHEN json_exists(item, '$.reviewer[0].name') THEN item ->> '$.reviewer[0].name'
        ELSE 'Anonymous' END AS display_name,
    response_id, valid
FROM ${landed_items} WHERE source = 'reviews'
