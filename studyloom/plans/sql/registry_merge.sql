-- uses: registry_entries
SELECT nctId, orgStudyIdInfo, title, clinicalTrialLink, firstSubmitDate, primaryCompletionDate, lastUpdateSubmitDate,
    resultsFirstSubmitDate, origin, fetched_at, count(*) OVER (PARTITION BY nctId) AS candidates
FROM registry_entries
QUALIFY row_number() OVER (
    PARTITION BY nctId
    ORDER BY @iso_date(lastUpdateSubmitDate) DESC NULLS LAST, fetched_at DESC, origin DESC, response_id DESC, place DESC
) = 1
