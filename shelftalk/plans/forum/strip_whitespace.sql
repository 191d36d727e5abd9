SELECT id, fetched_at,
    regexp_replace(selftext, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
        AS selftext
FROM ${post_snapshots}
