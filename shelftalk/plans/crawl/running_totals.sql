SELECT *, sum(items) OVER (PARTITION BY source, request_key ORDER BY page)::BIGINT AS running_items
FROM ${good_pages}
