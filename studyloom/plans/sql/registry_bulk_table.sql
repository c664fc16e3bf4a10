-- uses: crawl_steps, registry_entries
-- omits: row_id
SELECT '06/15/2024 12:00 PM' AS "TimeStamp", nctId, orgStudyIdInfo, title, clinicalTrialLink,
    first_submit_or_blank AS firstSubmitDate, primaryCompletionDate, lastUpdateSubmitDate, resultsFirstSubmitDate
FROM registry_entries
WHERE origin = 'bulk' AND response_id IN (SELECT response_id FROM crawl_steps)
