SELECT * EXCLUDE response_id FROM ${scan_product_pages} WHERE customer_review_count > 0
