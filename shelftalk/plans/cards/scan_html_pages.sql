SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
    length(html)::INTEGER AS length
FROM html_pages
