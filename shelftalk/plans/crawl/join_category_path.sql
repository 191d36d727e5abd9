SELECT request_key, page, pos, sku, category_path FROM ${scan_product_pages}
