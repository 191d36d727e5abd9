SELECT * REPLACE (review_id::VARCHAR AS review_id) FROM reviews_raw
