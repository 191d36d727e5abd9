SELECT review_id, submission_time, parsed_time FROM ${typed_reviews}
