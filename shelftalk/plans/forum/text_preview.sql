SELECT id, fetched_at, title, left(title, 50) || '...' AS title_preview FROM ${post_snapshots}
