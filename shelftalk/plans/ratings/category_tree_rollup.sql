WITH placed AS (
    SELECT product_sku, review_rating, string_split(category_path, ', ') AS pieces,
        generate_subscripts(string_split(category_path, ', '), 1)::INTEGER AS level
    FROM ${clean_reviews} WHERE category_path <> ''
), nodes AS (
    SELECT pieces[:level] AS node, level, count(*) AS reviews,
        count(DISTINCT product_sku) AS products, avg(review_rating) AS avg_rating
    FROM placed GROUP BY ALL
)
SELECT array_to_string(n.node, ', ') AS node_path, n.* EXCLUDE node,
    n.reviews / parent.reviews AS share_of_parent
FROM nodes n LEFT JOIN nodes parent ON parent.node = n.node[:-2]
