SELECT wholes[1] AS review_id, fields[2] AS product_sku, fields[3] AS review_title,
    fields[4] AS review_comment, decimals[5] AS review_rating, fields[6] AS reviewer_name,
    fields[7] AS submission_time,
    len(fields) <> 7 OR (fields[1] IS NOT NULL AND wholes[1] IS NULL)
        OR (fields[5] IS NOT NULL AND decimals[5] IS NULL) AS malformed
FROM ${csv_records} WHERE dataset = 'reviews'
