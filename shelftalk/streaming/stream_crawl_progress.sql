WITH good AS (
    SELECT source, request_key, count(*) AS pages FROM ${good_pages} GROUP BY ALL
)
SELECT request_key, coalesce(p.valid_pages, 0) AS valid_pages,
    coalesce(p.collected, 0) AS collected,
    coalesce(pages, 0) - coalesce(p.valid_pages, 0) AS stranded_pages,
    coalesce(p.finished, false) AS finished
FROM (SELECT DISTINCT 'reviews' AS source, request_key FROM review_responses)
LEFT JOIN good USING (source, request_key)
LEFT JOIN ${listing_progress} p USING (source, request_key)
