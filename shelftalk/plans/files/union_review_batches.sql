SELECT 'table' AS origin, * FROM reviews_raw
UNION ALL BY NAME
SELECT 'csv' AS origin, * FROM ${scan_review_csv}
UNION ALL BY NAME
SELECT 'api' AS origin, * EXCLUDE (page, pos, display_name) FROM ${scan_review_pages}
