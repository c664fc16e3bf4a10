-- uses: compliance_pairs
SELECT
    protocol_number, ic,
    count(nctId) // count(DISTINCT pi) AS registry_rows,
    count(DISTINCT pi) AS protocol_count,
    count(DISTINCT pi) FILTER (required) AS require_results_protocol_count,
    count(DISTINCT pi) FILTER (done) AS completed_protocol_count,
    count(*) FILTER (within_year) AS within_one_year_count,
    count(*) FILTER (first_late) AS results_submit_in_time_count1,
    count(*) FILTER (overdue) AS results_overdue_count,
    count(*) FILTER (posted) AS results_posted_count,
    count(*) FILTER (early) AS results_submit_in_time_count
FROM (SELECT *, [firstName, middleName, lastName] AS pi FROM compliance_pairs WHERE NOT blanks_unknown)
GROUP BY ALL
