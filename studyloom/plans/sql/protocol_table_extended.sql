-- uses: call_pi_rows
-- omits: id
SELECT
    TIMESTAMP '2024-06-15 12:00:00' AS "TimeStamp",
    * EXCLUDE (response_id, fetched_at, http_status, p, code, has_protocol, is_found),
    @blank(p -> '$.initialRegistrationToCTGov') AS initialRegistrationToCTGov,
    @blank(p -> '$.needsToComplyWithFDAAA') AS needsToComplyWithFDAAA,
    @blank(p -> '$.reportingResultsRequired') AS reportingResultsRequired,
    @blank(p -> '$.reportingInstitute') AS reportingInstitute,
    @blank(p -> '$.resultsEnteredReleasedQA') AS resultsEnteredReleasedQA,
    @blank(p -> '$.dateResultsFirstReleased') AS dateResultsFirstReleased,
    @blank(p -> '$.dateResultsLastReleased') AS dateResultsLastReleased,
    @blank(p -> '$.resultsPublishedCTGov') AS resultsPublishedCTGov,
    @blank(p -> '$.resultsPublishedWithinYear') AS resultsPublishedWithinYear
FROM call_pi_rows
WHERE http_status = 200 AND has_protocol AND response_id IN (SELECT response_id FROM @latest(protocol_details))
