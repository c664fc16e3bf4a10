-- uses: loaded_protocols, irb_study_table
WITH approvals AS (
    SELECT protocol_number, ic, count(parentStudyID) AS records, max(@iso_date(dateExpiration)) AS expires_on
    FROM loaded_protocols
    LEFT JOIN irb_study_table ON nullif(simplifiedParentStudyID, '') = @digits(protocol_number)
    WHERE tracker_accrual_status = 'Open'
    GROUP BY ALL
)
SELECT protocol_number, ic, CASE
    WHEN records = 0 THEN 'no_record'
    WHEN expires_on IS NULL THEN 'no_date'
    WHEN expires_on < DATE '2024-06-15' THEN 'expired'
    WHEN expires_on <= DATE '2024-09-13' THEN 'expiring'
END AS finding, expires_on, CAST(expires_on - DATE '2024-06-15' AS INT) AS days_left
FROM approvals
WHERE finding IS NOT NULL
