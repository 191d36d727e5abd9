SELECT * REPLACE (
    lower(trim(review_title, ' ')) AS review_title,
    lower(trim(review_comment, ' ')) AS review_comment,
    lower(trim(reviewer_name, ' ')) AS reviewer_name)
FROM reviews_raw
