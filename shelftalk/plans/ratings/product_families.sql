WITH RECURSIVE listed AS (
    SELECT DISTINCT review_id, product_sku AS sku FROM reviews_raw
    WHERE review_id IS NOT NULL AND product_sku IN ${distinct_keys}
), links AS (
    SELECT DISTINCT a.sku, b.sku AS other FROM listed a JOIN listed b USING (review_id)
), reached(sku, other) AS (
    SELECT sku, sku FROM ${distinct_keys}
    UNION
    SELECT reached.sku, links.other FROM reached JOIN links ON links.sku = reached.other
), members AS (
    SELECT sku, min(other) AS family_sku FROM reached GROUP BY sku
), sizes AS (
    SELECT family_sku, count(DISTINCT sku) AS family_size,
        count(DISTINCT review_id) AS family_reviews
    FROM members LEFT JOIN listed USING (sku) GROUP BY family_sku
)
SELECT * FROM members JOIN sizes USING (family_sku)
