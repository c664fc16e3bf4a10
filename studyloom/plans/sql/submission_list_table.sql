WITH calls AS (
    SELECT DISTINCT response_id, request_key, fetched_at, @json(body) AS doc,
        CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json' WHEN json_type(doc) <> 'ARRAY' THEN 'bad_shape' END AS reject_reason
    FROM submission_lists
), usable AS (
    SELECT * FROM calls WHERE reject_reason IS NULL
), elements AS (
    SELECT response_id, request_key, fetched_at, unnest(listed) AS element, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, @elements(doc) AS listed FROM @latest(usable))
), named AS (
    SELECT *, @string(element -> '$.ID') AS submission_id, CASE WHEN submission_id IS NOT NULL THEN element END AS e,
        regexp_extract(e ->> '$.dateSubmitted', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:Z|([+-])(\d\d):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']) AS sent
    FROM elements
)
SELECT response_id, request_key, CAST(place AS INT) AS element_no, submission_id,
    e ->> '$.parentStudyID' AS parent_study_id, e ->> '$.submissionType' AS submission_type,
    CASE WHEN sent.hours < '24' THEN try_strptime(sent.clock, '%Y-%m-%dT%H:%M:%S') - to_minutes(coalesce(
        60 * TRY_CAST(sent.sign || sent.hours AS INT) + TRY_CAST(sent.sign || sent.minutes AS INT), 0))
    END AS submitted_at,
    CASE WHEN e IS NOT NULL THEN CAST(CAST(fetched_at AS DATE) AS TIMESTAMP) END AS landed_at,
    CASE WHEN e IS NULL THEN 'no_id' END AS reject_reason
FROM named
UNION ALL BY NAME
SELECT response_id, request_key, reject_reason FROM calls WHERE reject_reason IS NOT NULL
