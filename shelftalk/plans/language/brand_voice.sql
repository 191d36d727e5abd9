WITH branded AS (
    SELECT sku, regexp_extract(lower(name), '[\pL\pN]+') AS brand FROM ${unique_products}
), texts AS (
    SELECT true AS is_post, concat_ws(' ', title, selftext) AS text FROM ${current_posts}
    UNION ALL
    SELECT false, body_raw FROM ${flatten_comments}
), mentions AS (
    SELECT is_post, unnest(list_distinct(regexp_extract_all(lower(text), '[\pL\pN]+'))) AS word
    FROM texts
)
SELECT brand, count(DISTINCT sku) AS products, count(product_sku) AS reviews,
    avg(review_rating) AS avg_rating,
    (SELECT count(*) FROM mentions WHERE word = brand AND is_post) AS posts,
    (SELECT count(*) FROM mentions WHERE word = brand AND NOT is_post) AS comments
FROM branded LEFT JOIN ${clean_reviews} ON product_sku = sku
WHERE brand <> '' GROUP BY brand
