SELECT * FROM ${comments_for_posts}
WHERE position <= 10 AND submission_id IN (SELECT id FROM ${top_posts})
