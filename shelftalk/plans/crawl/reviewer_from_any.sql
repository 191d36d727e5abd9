SELECT request_key, page, pos, review_id, display_name FROM ${scan_review_pages}
