-- uses: protocol_calls
SELECT protocol_number, response_id, fetched_at AS changed_at,
    lag(tracker_accrual_status) OVER (PARTITION BY protocol_number ORDER BY fetched_at, response_id) AS old_status,
    tracker_accrual_status AS new_status
FROM protocol_calls
WHERE is_found AND @string(p -> '$.tracker_accrual_status') <> ''
QUALIFY old_status <> new_status
