WITH reports AS (
    SELECT DISTINCT submission_id, parent_study_id, submitted_at
    FROM irb_submissions
    WHERE submission_type = 'Reportable New Information' AND submitted_at IS NOT NULL AND parent_study_id <> ''
), gaps AS (
    SELECT *, lag(submitted_at) OVER (PARTITION BY parent_study_id ORDER BY submitted_at) AS previous FROM reports
), numbered AS (
    SELECT *, count(*) FILTER (submitted_at >= previous + INTERVAL 720 HOUR)
        OVER (PARTITION BY parent_study_id ORDER BY submitted_at) AS episode
    FROM gaps
)
SELECT parent_study_id, min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS event_count
FROM numbered
GROUP BY parent_study_id, episode
