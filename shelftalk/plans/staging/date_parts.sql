SELECT *, year(parsed_time)::INTEGER AS review_year, month(parsed_time)::INTEGER AS review_month,
    (dayofweek(parsed_time) + 1)::INTEGER AS review_day_of_week,
    day(parsed_time)::INTEGER AS review_day_of_month
FROM ${parse_timestamp}
