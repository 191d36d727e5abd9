-- Every snapshot with its author marked if deleted, and its raw and stripped text.
SELECT id, title, url, score, num_comments, created_utc, coalesce(author, '[deleted]') AS author,
    subreddit, coalesce(selftext, '') AS selftext_raw,
    regexp_replace(selftext_raw, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
        AS selftext_cleaned_basic,
    hot_rank, fetched_at
FROM ${post_snapshots}
