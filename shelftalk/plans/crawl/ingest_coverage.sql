WITH landed AS (
    SELECT source, request_key, count(*) AS responses, count(error_class) AS failed
    FROM ${decoded_responses} GROUP BY source, request_key
)
SELECT landed.*, coalesce(p.valid_pages, 0) AS valid_pages, coalesce(p.collected, 0) AS collected,
    coalesce(p.declared, 0) AS declared,
    if(p.declared > 0, p.collected / p.declared, NULL) AS coverage
FROM landed LEFT JOIN ${listing_progress} p USING (source, request_key)
