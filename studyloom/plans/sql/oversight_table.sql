-- uses: list_entries
-- omits: id
SELECT TIMESTAMP '2024-06-15 12:00:00' AS "TimeStamp", pi, current_enrollment, study_risk_complexity,
    upcoming_dsmc_date, last_dsmc_review_date, next_imv, last_imv_date, next_iqc, study_database, crada_comments,
    mta_comments, study_oversight, method_add_oversight, protocol_number, planned_enroll_num
FROM oversight_records
WHERE protocol_number IN (SELECT protocol_number FROM list_entries WHERE list_name = 'active')
