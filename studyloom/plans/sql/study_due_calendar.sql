-- uses: irb_study_table, review_table, oversight_table
WITH duties(study, duty, written) AS (
    SELECT parentStudyID, 'irb_expiry', dateExpiration FROM irb_study_table
    UNION SELECT parentStudyID, 'annual_review', annualDueDate FROM review_table
    UNION SELECT parentStudyID, 'quadrennial_review', quadrennialDueDate FROM review_table
    UNION SELECT protocol_number, 'safety_committee', upcoming_dsmc_date FROM oversight_table
    UNION SELECT protocol_number, 'monitoring_visit', next_imv FROM oversight_table
    UNION SELECT protocol_number, 'quality_check', next_iqc FROM oversight_table
)
SELECT @digits(study) AS study_digits, duty, max(@iso_date(written)) AS due_on,
    CAST(due_on - DATE '2024-06-15' AS INT) AS days_left
FROM duties
WHERE study_digits <> ''
GROUP BY study_digits, duty
HAVING due_on IS NOT NULL
