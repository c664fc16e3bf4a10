-- uses: all_calls
WITH shapes AS (
    SELECT *, @payload(doc) AS payload, CASE feed
        WHEN 'protocol_lists' THEN json_type(doc, '$.protocols') = 'ARRAY'
        WHEN 'protocol_details' THEN json_type(doc, '$.returnedProtocol') = 'OBJECT'
        WHEN 'registry_studies' THEN json_type(doc, '$.protocolSection.identificationModule.nctId') = 'VARCHAR'
        WHEN 'registry_pages' THEN json_type(doc, '$.studies') = 'ARRAY'
        WHEN 'catalog_batches' THEN json_type(doc) = 'ARRAY'
        WHEN 'review_lists' THEN json_type(payload) = 'ARRAY'
        WHEN 'review_details' THEN json_type(payload) = 'OBJECT'
        WHEN 'irb_details' THEN json_type(payload, '$.parentStudyID') = 'VARCHAR'
    END AS has_shape
    FROM all_calls
)
SELECT feed, response_id, request_key, http_status, CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN doc IS NULL THEN 'bad_json'
    WHEN feed = 'protocol_details' AND (doc ->> '$.responseCode') IS DISTINCT FROM '200' THEN 'refused'
    WHEN has_shape IS NOT TRUE THEN 'bad_shape'
END AS reason
FROM shapes
WHERE reason IS NOT NULL
