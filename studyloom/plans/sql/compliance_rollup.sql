-- uses: compliance_pairs
SELECT
    CASE grouping(ic, research_phase) WHEN 0 THEN 'phase' WHEN 1 THEN 'institute' ELSE 'total' END AS grain,
    ic, research_phase,
    count(DISTINCT protocol_number) AS protocol_count,
    count(DISTINCT protocol_number) FILTER (required) AS require_results_protocol_count,
    count(DISTINCT protocol_number) FILTER (done) AS completed_protocol_count,
    count(DISTINCT protocol_number) FILTER (within_year) AS within_one_year_count,
    count(DISTINCT protocol_number) FILTER (first_late) AS results_submit_in_time_count1,
    count(DISTINCT protocol_number) FILTER (overdue) AS results_overdue_count,
    count(DISTINCT protocol_number) FILTER (posted) AS results_posted_count,
    count(DISTINCT protocol_number) FILTER (early) AS results_submit_in_time_count
FROM compliance_pairs
WHERE blanks_unknown
GROUP BY ROLLUP (ic, research_phase)
HAVING count(*) > 0
