-- uses: irb_study_table, study_links
WITH RECURSIVE reach(study_id, hops, nearest_serious) USING KEY (study_id) AS (
    SELECT DISTINCT parentStudyID, 0, parentStudyID
    FROM irb_study_table
    WHERE CAST(reportableNewInformation_rniDetermination -> '$.serious' AS VARCHAR) = 'true'
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_serious)
    FROM reach JOIN study_links ON a = study_id
    WHERE b NOT IN (SELECT study_id FROM recurring.reach)
    GROUP BY b
)
SELECT * FROM reach
