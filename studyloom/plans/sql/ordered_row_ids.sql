SELECT row_number() OVER (ORDER BY parent_study_id, submitted_at, submission_id, submission_type, landed_at) AS id, *
FROM irb_submissions
