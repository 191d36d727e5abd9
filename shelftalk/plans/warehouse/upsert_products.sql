WITH stored AS (SELECT * EXCLUDE (main_category, source_rows) FROM ${unique_products}),
batch AS (
    SELECT * EXCLUDE (request_key, page, pos, response_id)
    FROM ${scan_product_pages} WHERE sku NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY response_id DESC, pos DESC) = 1
), merged AS (
    SELECT *, 'kept' AS change FROM stored ANTI JOIN batch USING (sku)
    UNION ALL
    SELECT *, 'inserted' FROM batch ANTI JOIN stored USING (sku)
    UNION ALL
    SELECT *, 'unchanged' FROM (FROM batch INTERSECT FROM stored)
    UNION ALL
    SELECT *, 'updated' FROM (FROM batch EXCEPT FROM stored) SEMI JOIN stored USING (sku)
)
SELECT merged.*, stored.regular_price AS previous_price FROM merged LEFT JOIN stored USING (sku)
