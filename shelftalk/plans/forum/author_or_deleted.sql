SELECT id, fetched_at, coalesce(author, '[deleted]') AS author FROM ${post_snapshots}
