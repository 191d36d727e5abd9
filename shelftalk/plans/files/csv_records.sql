-- The records of every CSV file: their fields as text, and as numbers where they are numbers.
WITH lines AS (
    SELECT dataset, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+')[2:]) AS line
    FROM csv_files
), records AS (
    SELECT dataset, [
        nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM lines
)
SELECT dataset, fields,
    [if(regexp_full_match(f, '[+-]?\d+'), TRY_CAST(f AS BIGINT), NULL) FOR f IN fields] AS wholes,
    [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(f AS DOUBLE), NULL)
        FOR f IN fields] AS decimals
FROM records
