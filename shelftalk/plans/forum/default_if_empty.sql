SELECT id, fetched_at, coalesce(nullif(selftext, ''), '[No selftext]') AS selftext
FROM ${post_snapshots}
