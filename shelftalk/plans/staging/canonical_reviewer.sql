SELECT reviewer_name, count(*) AS reviews,
    if(lower(trim(reviewer_name, ' ')) NOT IN ('', 'n/a', 'null'),
        lower(trim(reviewer_name, ' ')), 'anonymous') AS counted_as
FROM reviews_raw GROUP BY reviewer_name
