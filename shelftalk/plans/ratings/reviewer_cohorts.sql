WITH dated AS (
    SELECT reviewer_name, review_rating, make_date(review_year, review_month, 1) AS written,
        min(written) OVER (PARTITION BY reviewer_name) AS cohort_month
    FROM ${clean_reviews} WHERE reviewer_name <> 'anonymous' AND submission_time IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT reviewer_name) AS members FROM dated GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, written)::INTEGER AS months_later,
    count(DISTINCT reviewer_name) AS reviewers, count(*) AS reviews,
    avg(review_rating) AS avg_rating, reviewers / members AS retention
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_later, members
