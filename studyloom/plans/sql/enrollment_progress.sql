-- uses: loaded_protocols
SELECT
    ic, tracker_accrual_status,
    count(*) AS protocols,
    count(*) FILTER (known) AS measured,
    CAST(sum(if(known, currentEnrollment, 0)) AS BIGINT) AS enrolled,
    CAST(sum(if(known, plannedEnrollment, 0)) AS BIGINT) AS planned,
    count(*) FILTER (known AND currentEnrollment >= plannedEnrollment) AS at_target,
    enrolled / nullif(planned, 0) AS fill_rate
FROM (SELECT *, currentEnrollment IS NOT NULL AND plannedEnrollment > 0 AS known FROM loaded_protocols)
GROUP BY ic, tracker_accrual_status
