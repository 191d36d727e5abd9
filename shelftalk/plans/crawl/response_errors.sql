SELECT source, response_id, request_key, page, status, error_class, body
FROM ${decoded_responses} WHERE error_class IS NOT NULL
