SELECT review_rating, count(*) AS reviews,
    row_number() OVER (ORDER BY count(*) DESC, review_rating)::INTEGER AS position
FROM reviews_raw GROUP BY review_rating
