SELECT source, response_id, error_class,
    if(error_class IS NULL, len(entries), NULL)::INTEGER AS items
FROM ${decoded_responses}
