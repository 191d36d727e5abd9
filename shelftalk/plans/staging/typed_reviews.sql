-- Raw reviews with their time as a UTC timestamp and their rating as a whole number.
WITH split AS (
    SELECT *, regexp_extract(
        trim(submission_time, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:[0-5]\d(?:\.\d+)?)?'
            || '(Z|[+-]\d\d(?::?\d\d)?)?)?$',
        ['day', 'clock', 'seconds', 'zone']) AS iso
    FROM reviews_raw
)
SELECT * EXCLUDE iso,
    make_timestamp(epoch_us(TRY_CAST(
        iso.day || ' ' || if(iso.clock = '', '00:00', iso.clock)
            || if(iso.seconds = '', ':00', left(iso.seconds, 10))
            || if(iso.zone = '', 'Z', iso.zone)
        AS TIMESTAMPTZ))) AS parsed_time,
    TRY_CAST(trunc(review_rating) AS INTEGER) AS whole_rating
FROM split
