-- uses: protocol_calls
WITH reports AS (
    SELECT nullif(@digits(protocol_number), '') AS digits, protocol_number, fetched_at AS known_at,
        tracker_accrual_status
    FROM protocol_calls
    WHERE is_found
    QUALIFY row_number() OVER (PARTITION BY digits, fetched_at ORDER BY response_id DESC) = 1
)
SELECT * EXCLUDE (digits)
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM irb_submissions)
ASOF LEFT JOIN reports ON digits = @digits(parent_study_id) AND submitted_at >= known_at
