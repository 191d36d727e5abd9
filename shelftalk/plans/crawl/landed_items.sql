-- The items of every good response, and whether their page is valid.
SELECT r.source, r.request_key, r.page, generate_subscripts(entries, 1)::INTEGER AS pos,
    r.response_id, v.page IS NOT NULL AS valid, unnest(entries) AS item
FROM ${decoded_responses} r LEFT JOIN ${valid_page_prefix} v USING (source, response_id)
WHERE error_class IS NULL
