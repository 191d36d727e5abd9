SELECT * EXCLUDE (depth, parent_id) FROM ${flatten_comments} WHERE position <= 10
