WITH calls AS (SELECT *, @json(body) AS doc, @payload(doc) AS d FROM @latest(review_details))
SELECT
    request_key,
    d ->> '$.submissionType' AS submissionType,
    d ->> '$.SRID' AS SRID,
    d ->> '$.SRName' AS SRName,
    d ->> '$.SRParentStudy' AS SRParentStudy,
    d ->> '$.followUpDueDate' AS followUpDueDate,
    d ->> '$.qRDueDate' AS qRDueDate,
    d ->> '$.srSubmittedDate' AS srSubmittedDate,
    d ->> '$.srExpeditedReviewSubmittedDate' AS srExpeditedReviewSubmittedDate,
    d ->> '$.srMeetingDate' AS srMeetingDate,
    d ->> '$.dateApproved' AS dateApproved,
    d ->> '$.determination' AS determination
FROM calls
WHERE http_status = 200 AND json_type(d) = 'OBJECT'
