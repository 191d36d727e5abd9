WITH fetches AS (
    SELECT source, error_class, count(*) OVER same_page AS attempts,
        (epoch_us(min(fetched_at) FILTER (error_class IS NULL) OVER same_page)
            - epoch_us(fetched_at)) / 1e6 AS waited
    FROM ${decoded_responses}
    WINDOW same_page AS (PARTITION BY source, request_key, page)
    QUALIFY row_number() OVER (same_page ORDER BY fetched_at, response_id) = 1
)
SELECT source, error_class, count(*) AS failed_pages,
    count(*) FILTER (attempts > 1) AS retried_pages, count(waited) AS recovered_pages,
    recovered_pages / nullif(retried_pages, 0) AS recovery_rate,
    avg(waited) AS avg_recovery_seconds, max(waited) AS max_recovery_seconds
FROM fetches WHERE error_class IS NOT NULL GROUP BY source, error_class
