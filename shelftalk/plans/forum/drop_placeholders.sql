SELECT submission_id, comment_id, kind, author, body, score, created_utc
FROM ${current_entries} WHERE kind IS DISTINCT FROM 'more' AND len(tree_path) > 0
