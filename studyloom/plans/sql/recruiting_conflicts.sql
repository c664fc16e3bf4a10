-- uses: loaded_protocols
WITH listings AS (
    SELECT request_key AS nct_number, @json(body) AS doc,
        doc ->> '$.protocolSection.statusModule.overallStatus' AS registry_status
    FROM @latest(registry_studies)
    WHERE http_status = 200 AND @string(doc -> '$.protocolSection.identificationModule.nctId') IS NOT NULL
)
SELECT protocol_number, ic, nct_number, tracker_accrual_status, registry_status, CASE
    WHEN tracker_accrual_status = 'Open' AND registry_status NOT IN ('', 'RECRUITING') THEN 'open_not_advertised'
    WHEN tracker_accrual_status IN ('Pending', 'On Hold', 'Closed to Accrual', 'Completed', 'Terminated', 'Withdrawn')
        AND registry_status = 'RECRUITING' THEN 'advertised_not_open'
END AS issue
FROM loaded_protocols JOIN listings USING (nct_number)
WHERE issue IS NOT NULL AND nct_number SIMILAR TO 'NCT[0-9]{8}'
