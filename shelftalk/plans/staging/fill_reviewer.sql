SELECT * REPLACE (coalesce(reviewer_name, 'anonymous') AS reviewer_name) FROM reviews_raw
