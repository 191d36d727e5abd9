SELECT * REPLACE (TRY_CAST(trunc(review_rating) AS INTEGER) AS review_rating) FROM reviews_raw
