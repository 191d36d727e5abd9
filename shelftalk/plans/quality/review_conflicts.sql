SELECT review_id, count(*) AS copies, count(DISTINCT r) AS versions, concat_ws(',',
    if(count(DISTINCT [product_sku]) > 1, 'product_sku', NULL),
    if(count(DISTINCT [review_title]) > 1, 'review_title', NULL),
    if(count(DISTINCT [review_comment]) > 1, 'review_comment', NULL),
    if(count(DISTINCT [review_rating]) > 1, 'review_rating', NULL),
    if(count(DISTINCT [reviewer_name]) > 1, 'reviewer_name', NULL),
    if(count(DISTINCT [submission_time]) > 1, 'submission_time', NULL)) AS differing_columns
FROM reviews_raw r WHERE review_id IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT r) > 1
