SELECT count(*) AS row_count FROM reviews_raw
