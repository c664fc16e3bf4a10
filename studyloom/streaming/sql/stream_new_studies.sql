SELECT parent_study_id, min(landed_at) AS first_landed_at, min(submitted_at) AS first_submitted_at,
    count(DISTINCT submission_id) AS initial_submissions
FROM irb_submissions
WHERE submission_type = 'Initial Study' AND parent_study_id IS NOT NULL
GROUP BY ALL
