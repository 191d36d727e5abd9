SELECT source, response_id, total, total_pages FROM ${decoded_responses} WHERE error_class IS NULL
