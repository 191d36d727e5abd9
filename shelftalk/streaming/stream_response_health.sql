SELECT source,
    make_timestamp((epoch_us(fetched_at) // 900000000 - back) * 900000000) AS window_start,
    count(*) AS responses, count(error_class) AS failed,
    count(*) FILTER (status = 429) AS throttled, count(error_class) / count(*) AS failure_rate
FROM (SELECT *, unnest(range(4)) AS back FROM ${decoded_responses})
GROUP BY ALL
