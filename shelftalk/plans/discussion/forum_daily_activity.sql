WITH dated AS (
    SELECT *, DATE '1970-01-01' + floor(created_utc / 86400)::INTEGER AS activity_date
    FROM ${contributions}
    WHERE isfinite(created_utc) AND created_utc >= -62135596800 AND created_utc < 253402300800
), marked AS (
    SELECT *, activity_date = min(activity_date) OVER (PARTITION BY subreddit, author) AS first_day
    FROM dated
)
SELECT subreddit, activity_date, count(*) FILTER (is_post) AS posts,
    count(*) FILTER (NOT is_post) AS comments, count(DISTINCT author) AS authors,
    count(DISTINCT author) FILTER (first_day) AS new_authors
FROM marked GROUP BY subreddit, activity_date
