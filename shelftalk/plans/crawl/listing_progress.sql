-- How far each listing with a valid page got.
SELECT source, request_key, count(*) AS valid_pages, sum(items)::BIGINT AS collected,
    arg_max(total, page) AS declared, max(page) >= arg_max(total_pages, page) AS finished
FROM ${valid_page_prefix} GROUP BY source, request_key
