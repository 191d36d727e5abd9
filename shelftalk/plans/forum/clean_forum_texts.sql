WITH comments AS (
    FROM (
        SELECT submission_id, comment_id, author, body_raw AS body, score, created_utc, position
        FROM ${placed_comments}
        UNION ALL BY NAME
        SELECT * EXCLUDE (parent_id, fetched_at) FROM comment_feed
    )
    WHERE comment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY submission_id, comment_id ORDER BY position NULLS LAST) = 1
), items AS (
    SELECT 'post' AS kind, id AS submission_id, id AS item_id, subreddit, author, title,
        selftext AS text, score, created_utc
    FROM ${current_posts}
    UNION ALL
    SELECT 'comment', submission_id, comment_id, coalesce(p.subreddit, c.subreddit), c.author, '',
        body, c.score, c.created_utc
    FROM comments c LEFT JOIN ${current_posts} p ON id = submission_id
), stripped AS (
    SELECT * EXCLUDE (title, text),
        lower(regexp_replace(
            COLUMNS(['title', 'text']),
            '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')) AS '\0',
        CASE WHEN created_utc >= 0 AND created_utc < 253402300800
            THEN make_timestamp(floor(created_utc)::BIGINT * 1000000) END AS created_time
    FROM items
), filled AS (
    SELECT * REPLACE (
        if(title NOT IN ('[deleted]', '[removed]'), title, '') AS title,
        if(text NOT IN ('[deleted]', '[removed]'), text, '') AS text)
    FROM stripped
)
SELECT kind, submission_id, item_id, subreddit, coalesce(author, '[deleted]') AS author, title, text,
    length(text)::INTEGER AS text_length, score, created_time,
    year(created_time)::INTEGER AS created_year, month(created_time)::INTEGER AS created_month,
    dayofweek(created_time)::INTEGER + 1 AS created_day_of_week,
    day(created_time)::INTEGER AS created_day_of_month
FROM filled
