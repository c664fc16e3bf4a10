-- uses: protocol_table
SELECT
    accrual_inst AS ic,
    count(*) AS protocol_count,
    count(*) FILTER (tracker_accrual_status IS DISTINCT FROM 'Withdrawn') AS require_results_protocol_count,
    count(*) FILTER (primary_completion_date = '' OR @us_date(primary_completion_date) <= DATE '2024-06-15')
        AS completed_protocol_count
FROM protocol_table
WHERE study_type = 'Interventional'
GROUP BY ALL
