WITH RECURSIVE edges AS (
    SELECT from_author, to_author, replies / sum(replies) OVER (PARTITION BY from_author) AS share
    FROM ${reply_edges}
), authors AS (
    SELECT author, count(*) OVER () AS n, author NOT IN (SELECT from_author FROM edges) AS dead_end
    FROM (SELECT from_author AS author FROM edges UNION SELECT to_author FROM edges)
), ranks(step, author, influence) AS (
    SELECT 0, author, 1 / n FROM authors
    UNION ALL (
        WITH received AS (
            SELECT to_author AS author, sum(influence * share) AS amount
            FROM ranks JOIN edges ON from_author = author GROUP BY to_author
        )
        SELECT step + 1, author, 0.15 / n
            + 0.85 * (coalesce(amount, 0) + sum(if(dead_end, influence, 0)) OVER () / n)
        FROM ranks JOIN authors USING (author) LEFT JOIN received USING (author)
        WHERE step < 20)
)
SELECT author, influence FROM ranks WHERE step = 20
