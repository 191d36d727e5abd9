SELECT review_id, review_comment, review_length FROM ${clean_reviews}
