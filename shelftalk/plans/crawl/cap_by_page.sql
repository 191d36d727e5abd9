SELECT request_key, page, pos, sku, name,
    rank() OVER (PARTITION BY request_key ORDER BY page) - 1 AS items_before
FROM ${scan_product_pages} QUALIFY items_before < 1000
