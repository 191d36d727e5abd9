SELECT (SELECT count(*) FROM reviews_raw) AS review_rows, count(*) AS joined_rows,
    count(*) - count(sku) AS orphan_rows,
    (SELECT count(*) FROM ${dedup_by_key}) AS kept_rows,
    count(*) - (SELECT count(*) FROM ${dedup_by_key}) AS removed_rows
FROM ${join_reviews_products}
