SELECT column_name, row_count, row_count - n AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${clean_reviews})
UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
