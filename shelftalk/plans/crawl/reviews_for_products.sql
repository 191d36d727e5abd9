SELECT * FROM ${scan_review_pages} WHERE request_key IN ${distinct_keys}
