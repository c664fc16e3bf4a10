-- uses: protocol_calls
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY protocol_number ORDER BY fetched_at, response_id) AS place,
        row_number() OVER (
            PARTITION BY protocol_number, tracker_accrual_status, primary_completion_date, nct_number
            ORDER BY fetched_at, response_id
        ) AS place_among_equals
    FROM protocol_calls
    WHERE is_found
), islands AS (
    SELECT protocol_number, tracker_accrual_status, primary_completion_date, nct_number, place - place_among_equals,
        min(place) AS starts, min(fetched_at) AS valid_from, count(*) AS calls
    FROM ordered
    GROUP BY ALL
)
SELECT protocol_number, CAST(row_number() OVER by_time AS INT) AS version_no, tracker_accrual_status,
    primary_completion_date, nct_number, valid_from, lead(valid_from) OVER by_time AS valid_to, calls
FROM islands
WINDOW by_time AS (PARTITION BY protocol_number ORDER BY starts)
