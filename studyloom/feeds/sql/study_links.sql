-- uses: irb_study_table
WITH named AS (
    SELECT parentStudyID AS a, @string(entry -> '$.ID') AS b
    FROM irb_study_table, unnest(@elements(reportableNewInformation_relatedStudies)) AS e(entry)
    WHERE b <> ''
)
SELECT a, b FROM named UNION SELECT b, a FROM named UNION SELECT parentStudyID, parentStudyID FROM irb_study_table
