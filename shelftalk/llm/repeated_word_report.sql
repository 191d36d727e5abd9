WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT serial, doc_id, place, word,
           if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS sequence
    FROM (SELECT serial, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT serial, place, word,
           sequence IS NOT NULL
           AND min(doc_id) OVER (PARTITION BY sequence) IS DISTINCT FROM doc_id AS repeated
    FROM windows
), rests AS (
    SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (
        FROM judged
        QUALIFY NOT bool_or(repeated) OVER (PARTITION BY serial ORDER BY place ROWS 12 PRECEDING)
    )
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN rests USING (serial)
