-- The good response that landed last for each page of each listing.
SELECT source, request_key, page, response_id, total, total_pages, len(entries)::INTEGER AS items
FROM ${decoded_responses} WHERE error_class IS NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY source, request_key, page)
