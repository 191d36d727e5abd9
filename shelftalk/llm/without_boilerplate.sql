WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, source, text FROM documents
), lines AS (
    SELECT serial, source, line, number, trim(line, e' \t\f\r' || chr(11)) AS content
    FROM numbered, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY own(line, number)
), boilerplate AS (
    SELECT content, true AS removed FROM (SELECT DISTINCT content, source FROM lines)
    WHERE content <> '' GROUP BY content HAVING count(*) >= 10
), rests AS (
    SELECT serial, count(*) AS n_lines, count(removed) AS n_removed_lines,
           string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL) AS rest
    FROM lines LEFT JOIN boilerplate USING (content) GROUP BY serial
)
SELECT doc_id, source, if(text IS NULL, NULL, coalesce(rest, '')) AS text, n_lines, n_removed_lines
FROM numbered JOIN rests USING (serial)
