SELECT response_id, * EXCLUDE (response_id, valid, display_name) FROM ${landed_reviews}
