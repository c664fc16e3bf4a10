-- uses: protocol_table, registry_entries
-- omits: id
SELECT TIMESTAMP '2024-06-15 12:00:00' AS "TimeStamp", nctId, orgStudyIdInfo, title, clinicalTrialLink,
    firstSubmitDate, primaryCompletionDate, lastUpdateSubmitDate, resultsFirstSubmitDate
FROM registry_entries
WHERE origin = 'keyed'
    AND response_id IN (SELECT response_id FROM @latest(registry_studies))
    AND request_key IN (SELECT nct_number FROM protocol_table WHERE nct_number NOT IN ('', 'N/A', 'None'))
