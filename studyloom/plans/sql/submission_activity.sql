WITH submitted AS (
    SELECT *, CAST(submitted_at AS DATE)
        - lag(CAST(submitted_at AS DATE)) OVER (PARTITION BY parent_study_id ORDER BY submitted_at) AS gap
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM irb_submissions WHERE parent_study_id <> '')
)
SELECT
    parent_study_id,
    count(*) AS submissions,
    count(*) FILTER (submission_type = 'Initial Study') AS initial_studies,
    count(*) FILTER (submission_type = 'Modification') AS modifications,
    count(*) FILTER (submission_type = 'Continuing Review') AS continuing_reviews,
    count(*) FILTER (submission_type = 'Reportable New Information') AS reportable_events,
    submissions - initial_studies - modifications - continuing_reviews - reportable_events AS other_types,
    min(submitted_at) AS first_at,
    max(submitted_at) AS last_at,
    CAST(max(gap) AS INT) AS longest_gap_days
FROM submitted
GROUP BY parent_study_id
