SELECT * EXCLUDE (valid, response_id) FROM ${landed_reviews} WHERE valid
