-- uses: initial_studies
-- omits: row_id
WITH calls AS (SELECT *, @json(body) AS doc, @payload(doc) AS listed FROM @latest(review_lists))
SELECT
    r ->> '$.ID' AS ID,
    r ->> '$.parentStudyID' AS parentStudyID,
    r ->> '$.state' AS state,
    r ->> '$.srStudyType' AS srStudyType,
    r ->> '$.piFirstName' AS piFirstName,
    r ->> '$.piMiddleName' AS piMiddleName,
    r ->> '$.piLastName' AS piLastName,
    r ->> '$.title' AS title,
    r ->> '$.submissionTypeID' AS submissionTypeID,
    r ->> '$.submissionType' AS submissionType,
    r ->> '$.dateApproved' AS dateApproved,
    r ->> '$.annualDueDate' AS annualDueDate,
    r ->> '$.quadrennialDueDate' AS quadrennialDueDate,
    r ->> '$.srModifiedDate' AS srModifiedDate,
    r ->> '$.srcWorkSpaceLink' AS srcWorkSpaceLink
FROM calls JOIN initial_studies USING (request_key), unnest(@elements(listed)) AS e(r)
WHERE http_status = 200 AND json_type(r) = 'OBJECT' AND state IS DISTINCT FROM 'Discarded'
