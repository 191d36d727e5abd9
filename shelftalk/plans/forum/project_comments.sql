SELECT DISTINCT comment_id, submission_id, coalesce(author, '[deleted]') AS author,
    body AS body_raw,
    regexp_replace(body, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
        AS body_cleaned_basic,
    score, created_utc, subreddit
FROM comment_feed
