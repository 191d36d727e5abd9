WITH stored AS (SELECT * FROM ${clean_reviews} WHERE review_id IS NOT NULL),
batch AS (SELECT * FROM ${responses_to_clean_reviews} WHERE review_id IS NOT NULL)
SELECT *, 'kept' AS change FROM stored ANTI JOIN batch USING (review_id)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN stored USING (review_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM batch INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM batch EXCEPT FROM stored) SEMI JOIN stored USING (review_id)
