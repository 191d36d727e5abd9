-- The latest snapshot of each post, as landed.
SELECT * FROM ${post_snapshots}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
