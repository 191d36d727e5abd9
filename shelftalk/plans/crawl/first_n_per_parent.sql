SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY page, pos)::INTEGER AS position
FROM ${scan_review_pages} QUALIFY position <= 2
