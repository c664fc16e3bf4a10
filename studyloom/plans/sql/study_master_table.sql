-- uses: protocol_table, registry_table, results_reporting_status, protocol_publications, irb_study_table, review_table, protocol_catalog_table, oversight_table
WITH own AS (
    SELECT protocol_number, protocol_title, accrual_inst, tracker_accrual_status, currentEnrollment, nct_number,
        nullif(@digits(protocol_number), '') AS digits, count(*) AS pi_count
    FROM protocol_table
    GROUP BY ALL
)
SELECT own.protocol_number, protocol_title, accrual_inst, tracker_accrual_status, currentEnrollment, pi_count,
    EXISTS (SELECT 1 FROM registry_table WHERE nctId = own.nct_number) AS registered, standing, papers,
    (SELECT max(@iso_date(dateExpiration)) FROM irb_study_table WHERE @digits(parentStudyID) = own.digits)
        AS irb_expires_on,
    (SELECT count(DISTINCT nullif(ID, '')) FROM review_table WHERE @digits(parentStudyID) = own.digits) AS reviews,
    (SELECT max(@iso_date(dateApproved)) FROM review_table WHERE @digits(parentStudyID) = own.digits) AS last_review_on,
    (SELECT min(nullif(sponsor, '')) FROM protocol_catalog_table WHERE @digits(formattedProtocolNumber) = own.digits)
        AS sponsor,
    (SELECT max(@iso_date(next_imv)) FROM oversight_table AS o WHERE @digits(o.protocol_number) = own.digits)
        AS next_visit_on,
    count(digits) OVER (PARTITION BY digits) > 1 AS ambiguous
FROM own
LEFT JOIN results_reporting_status USING (protocol_number)
LEFT JOIN protocol_publications USING (protocol_number)
