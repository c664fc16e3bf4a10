-- uses: list_entries
-- omits: id
WITH calls AS (
    SELECT DISTINCT response_id, fetched_at, records, @json(body) AS doc,
        coalesce(http_status = 200 AND json_type(doc) = 'ARRAY', false) AS is_usable
    FROM oversight_exports
), asked AS (
    SELECT DISTINCT unnest(records) AS request_key, response_id, fetched_at, is_usable FROM calls
), answered AS (
    SELECT * FROM asked
    WHERE is_usable AND request_key IN (SELECT protocol_number FROM list_entries WHERE list_name = 'active')
), forms AS (
    SELECT response_id, f, @string(f -> '$.protocol_number') AS request_key FROM calls, unnest(@elements(doc)) AS e(f)
)
SELECT TIMESTAMP '2024-06-15 12:00:00' AS "TimeStamp",
    f ->> '$.pi' AS pi,
    f ->> '$.current_enrollment' AS current_enrollment,
    f ->> '$.study_risk_complexity' AS study_risk_complexity,
    f ->> '$.upcoming_dsmc_date' AS upcoming_dsmc_date,
    f ->> '$.last_dsmc_review_date' AS last_dsmc_review_date,
    f ->> '$.next_imv' AS next_imv,
    f ->> '$.last_imv_date' AS last_imv_date,
    f ->> '$.next_iqc' AS next_iqc,
    f ->> '$.study_database' AS study_database,
    f ->> '$.crada_comments' AS crada_comments,
    f ->> '$.mta_comments' AS mta_comments,
    f ->> '$.study_oversight' AS study_oversight,
    f ->> '$.method_add_oversight' AS method_add_oversight,
    request_key AS protocol_number,
    f ->> '$.planned_enroll_num' AS planned_enroll_num,
    good.response_id, good.response_id <> newest.response_id AS stale
FROM forms
JOIN @latest(answered) AS good USING (request_key, response_id)
JOIN @latest(asked) AS newest USING (request_key)
