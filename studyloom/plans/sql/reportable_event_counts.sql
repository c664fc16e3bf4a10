-- uses: irb_study_table
SELECT @string(entry) AS category, riskLevel, count(DISTINCT parentStudyID) AS studies,
    count(DISTINCT parentStudyID)
        FILTER (CAST(reportableNewInformation_rniDetermination -> '$.serious' AS VARCHAR) = 'true') AS serious_studies
FROM (SELECT *, CAST(reportableNewInformation_category AS JSON) AS given FROM irb_study_table),
    unnest(list_append(@elements(given), given)) AS e(entry)
WHERE category IS NOT NULL
GROUP BY ALL
