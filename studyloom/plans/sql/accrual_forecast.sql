-- uses: protocol_calls, protocol_table
WITH counts AS (
    SELECT protocol_number, list(currentEnrollment ORDER BY fetched_at, response_id) AS counted,
        CAST(CAST(max(fetched_at) AS DATE) - CAST(min(fetched_at) AS DATE) AS INT) AS days_observed
    FROM protocol_calls
    WHERE is_found AND currentEnrollment IS NOT NULL
    GROUP BY ALL
), loaded AS (
    SELECT DISTINCT protocol_number, accrual_inst, tracker_accrual_status, plannedEnrollment FROM protocol_table
)
SELECT protocol_number, accrual_inst AS ic, counted[-1] AS enrolled, plannedEnrollment AS planned,
    counted[-1] - counted[1] AS gained, days_observed, gained <= 0 AS stalled,
    CASE WHEN gained > 0 THEN ((planned - enrolled) * days_observed + gained - 1) // gained END AS days_to_target
FROM counts JOIN loaded USING (protocol_number)
WHERE tracker_accrual_status = 'Open' AND days_observed >= 30 AND enrolled < planned
