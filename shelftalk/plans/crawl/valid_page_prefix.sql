WITH linked AS (
    SELECT *, page = row_number() OVER w AND page <= lag(total_pages, 1, 1) OVER w AS follows
    FROM ${good_pages} WHERE page >= 1
    WINDOW w AS (PARTITION BY source, request_key ORDER BY page)
)
SELECT * EXCLUDE follows, sum(items) OVER w::BIGINT AS running_items
FROM linked
WINDOW w AS (PARTITION BY source, request_key ORDER BY page)
QUALIFY bool_and(follows) OVER w
