SELECT year(submitted_at) AS submission_year, parent_study_id, count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY submission_year) AS year_total
FROM irb_submissions
WHERE submitted_at IS NOT NULL AND parent_study_id <> ''
GROUP BY submission_year, parent_study_id
