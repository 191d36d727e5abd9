SELECT * EXCLUDE (hot_rank, fetched_at) FROM ${formed_posts}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
