-- uses: initial_studies
-- omits: id
WITH calls AS (SELECT *, @json(body) AS doc, @payload(doc) AS d FROM @latest(irb_details))
SELECT
    TIMESTAMP '2024-06-15 12:00:00' AS "TimeStamp",
    @string(d -> '$.parentStudyID') AS parentStudyID,
    @digits(parentStudyID) AS simplifiedParentStudyID,
    d ->> '$.piFirstName' AS piFirstName,
    d ->> '$.piMiddleName' AS piMiddleName,
    d ->> '$.piLastName' AS piLastName,
    d ->> '$.piEmail' AS piEmail,
    d ->> '$.title' AS title,
    d ->> '$.shortTitle' AS shortTitle,
    d ->> '$.riskLevel' AS riskLevel,
    d ->> '$.dateApproved' AS dateApproved,
    d ->> '$.dateExpiration' AS dateExpiration,
    nullif(CAST(d -> '$.reportableNewInformation_category' AS VARCHAR), 'null')
        AS reportableNewInformation_category,
    nullif(CAST(d -> '$.reportableNewInformation_relatedStudies' AS VARCHAR), 'null')
        AS reportableNewInformation_relatedStudies,
    nullif(CAST(d -> '$.reportableNewInformation_supportingDocuments' AS VARCHAR), 'null')
        AS reportableNewInformation_supportingDocuments,
    nullif(CAST(d -> '$.reportableNewInformation_rniDetermination' AS VARCHAR), 'null')
        AS reportableNewInformation_rniDetermination
FROM calls JOIN initial_studies USING (request_key)
WHERE http_status = 200 AND parentStudyID IS NOT NULL
