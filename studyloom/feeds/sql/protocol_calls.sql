SELECT
    request_key AS protocol_number, response_id, fetched_at, http_status, p,
    doc ->> '$.responseCode' AS code,
    json_type(p) = 'OBJECT' AS has_protocol,
    code = '200' AND has_protocol AS is_found,
    @blank(p -> '$.protocol_title') AS protocol_title,
    @blank(p -> '$.accrual_inst') AS accrual_inst,
    @blank(p -> '$.accrual_status') AS accrual_status,
    @blank(p -> '$.coord_site_name') AS coord_site,
    @blank(p -> '$.tracker_accrual_status') AS tracker_accrual_status,
    @blank(p -> '$.research_type') AS research_type,
    @blank(p -> '$.research_phase') AS research_phase,
    @blank(p -> '$.study_type') AS study_type,
    @blank(p -> '$.start_date_of_study') AS start_date_of_study,
    @blank(p -> '$.primary_completion_date') AS primary_completion_date,
    @blank(p -> '$.date_first_part_enrolled') AS date_first_part_enrolled,
    @blank(p -> '$.irb_name') AS irb_name,
    @blank(p -> '$.z_number') AS z_number,
    @blank(p -> '$.nct_number') AS nct_number,
    list_reduce(
        [TRY_CAST(p ->> ('$.enrollment_forms[0].total_' || race) AS BIGINT) FOR race IN races], lambda a, b: a + b
    ) AS currentEnrollment,
    list_reduce(
        [TRY_CAST(p ->> ('$.target_enrollments[0].total_' || race) AS BIGINT) FOR race IN races[:6]],
        lambda a, b: a + b
    ) AS plannedEnrollment
FROM (
    SELECT DISTINCT *, @json(body) AS doc, doc -> '$.returnedProtocol' AS p,
        ['american_indian', 'asian', 'black', 'hawaiian', 'more_than_one_race', 'white', 'unknowns'] AS races
    FROM protocol_details
)
