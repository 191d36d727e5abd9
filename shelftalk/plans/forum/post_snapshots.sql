-- The landed snapshots with their time as a plain UTC timestamp.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM posts_landed
