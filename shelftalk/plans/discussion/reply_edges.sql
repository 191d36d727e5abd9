SELECT author AS from_author, parent_author AS to_author, count(*) AS replies,
    count(DISTINCT submission_id) AS threads
FROM ${placed_comments}
WHERE author <> parent_author AND '[deleted]' NOT IN (author, parent_author)
GROUP BY author, parent_author
