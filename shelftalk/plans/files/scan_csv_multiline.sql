SELECT fields[1] AS review_id, fields[2] AS product_sku, fields[3] AS review_title,
    fields[4] AS review_comment, fields[5] AS review_rating, fields[6] AS reviewer_name,
    fields[7] AS submission_time, len(fields) <> 7 AS ragged
FROM ${csv_records} WHERE dataset = 'reviews'
