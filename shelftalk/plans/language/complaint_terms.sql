WITH rated AS (
    SELECT main_category, review_comment, review_rating < 3 AS low,
        count(*) FILTER (review_rating < 3) OVER (PARTITION BY main_category) AS all_low,
        count(*) FILTER (review_rating > 3) OVER (PARTITION BY main_category) AS all_high
    FROM ${clean_reviews} WHERE main_category IS NOT NULL AND review_rating IN (1, 2, 4, 5)
), counted AS (
    SELECT main_category, word, all_low, all_high, count(*) FILTER (low) AS low_reviews,
        count(*) FILTER (NOT low) AS high_reviews
    FROM (
        SELECT *, unnest(list_distinct(regexp_extract_all(review_comment, '[\pL\pN]+'))) AS word
        FROM rated)
    GROUP BY ALL
)
SELECT main_category, row_number() OVER (
        PARTITION BY main_category
        ORDER BY (low_reviews + 1) / (high_reviews + 1) DESC, word)::INTEGER AS position,
    word, low_reviews, high_reviews,
    ((low_reviews + 1) / (all_low + 2)) / ((high_reviews + 1) / (all_high + 2)) AS lift
FROM counted WHERE low_reviews >= 3 QUALIFY position <= 20
