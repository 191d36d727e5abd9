SELECT * EXCLUDE (request_key, page, pos, display_name) FROM ${scan_review_pages}
WHERE request_key IN (SELECT sku FROM ${extract_products} WHERE sku NOT IN ('', '0'))
