SELECT * REPLACE (
    coalesce(review_title, '') AS review_title, coalesce(review_comment, '') AS review_comment)
FROM reviews_raw
