-- uses: protocol_calls
SELECT protocol_number, response_id, fetched_at, protocol_title, accrual_inst, tracker_accrual_status, study_type,
    primary_completion_date, nct_number, currentEnrollment
FROM protocol_calls
WHERE is_found OR code = '404'
QUALIFY row_number() OVER (PARTITION BY protocol_number ORDER BY fetched_at DESC, response_id DESC) = 1 AND is_found
