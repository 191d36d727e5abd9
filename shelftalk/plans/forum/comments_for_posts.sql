SELECT c.* EXCLUDE (position, depth, parent_id), subreddit, position
FROM ${flatten_comments} c JOIN ${filter_has_comments} ON submission_id = id
