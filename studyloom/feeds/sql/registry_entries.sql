WITH studies AS (
    SELECT DISTINCT 'keyed' AS origin, request_key, response_id, fetched_at, 1 AS place, @json(body) AS study
    FROM registry_studies
    WHERE http_status = 200
    UNION ALL
    SELECT 'bulk', request_key, response_id, fetched_at, generate_subscripts(listed, 1), unnest(listed)
    FROM (SELECT DISTINCT *, @json(body) AS doc, @elements(doc -> '$.studies') AS listed FROM registry_pages)
    WHERE http_status = 200
), modules AS (
    SELECT *, study -> '$.protocolSection.identificationModule' AS ids, study -> '$.protocolSection.statusModule' AS s,
        json_type(s) IS DISTINCT FROM 'NULL' AS has_status
    FROM studies
)
SELECT
    origin, request_key, response_id, fetched_at, place, ids,
    @string(ids -> '$.nctId') AS nctId,
    if(json_type(ids, '$.orgStudyIdInfo') = 'NULL', NULL, @blank(ids -> '$.orgStudyIdInfo.id')) AS orgStudyIdInfo,
    @blank(ids -> '$.officialTitle') AS title,
    'https://registry.example/study/' || nctId AS clinicalTrialLink,
    s ->> '$.studyFirstSubmitDate' AS firstSubmitDate,
    CASE WHEN has_status AND json_type(s, '$.primaryCompletionDateStruct') IS DISTINCT FROM 'NULL'
        THEN @blank(s -> '$.primaryCompletionDateStruct.date') END AS primaryCompletionDate,
    CASE WHEN has_status THEN @blank(s -> '$.lastUpdateSubmitDate') END AS lastUpdateSubmitDate,
    CASE WHEN has_status THEN @blank(s -> '$.resultsFirstSubmitDate') END AS resultsFirstSubmitDate,
    CASE WHEN has_status THEN @blank(s -> '$.studyFirstSubmitDate') END AS first_submit_or_blank
FROM modules
WHERE nctId IS NOT NULL
