WITH snapshots AS (
    SELECT DISTINCT id, fetched_at, score, num_comments, selftext FROM ${post_snapshots}
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY id, score, num_comments, selftext ORDER BY fetched_at)
        AS run
    FROM snapshots
)
SELECT id, row_number() OVER w::INTEGER AS version, score, num_comments, selftext,
    count(*) AS snapshots, min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER w AS valid_to
FROM numbered GROUP BY id, score, num_comments, selftext, run
WINDOW w AS (PARTITION BY id ORDER BY min(fetched_at))
