SELECT DISTINCT parent_study_id AS request_key
FROM irb_submissions
WHERE submission_type = 'Initial Study' AND parent_study_id IS NOT NULL
