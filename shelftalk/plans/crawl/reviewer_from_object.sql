SELECT request_key, page, pos, review_id, reviewer_name FROM ${scan_review_pages}
