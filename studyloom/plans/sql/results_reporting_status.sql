-- uses: loaded_protocols, registry_table
WITH trials AS (
    SELECT protocol_number, ic, nct_number,
        CAST(@us_date(primary_completion_date) + INTERVAL 1 YEAR AS DATE) AS deadline,
        min(@iso_date(resultsFirstSubmitDate)) AS results_date, count(nctId) AS entries
    FROM loaded_protocols LEFT JOIN registry_table ON nctId = nct_number
    WHERE study_type = 'Interventional' AND tracker_accrual_status IS DISTINCT FROM 'Withdrawn'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (entries),
    CASE
        WHEN entries = 0 THEN 'unregistered'
        WHEN deadline IS NULL THEN 'no_deadline'
        WHEN results_date <= deadline THEN 'on_time'
        WHEN results_date > deadline THEN 'late'
        WHEN deadline < DATE '2024-06-15' THEN 'overdue'
        ELSE 'pending'
    END AS standing,
    CAST(CASE standing WHEN 'late' THEN results_date WHEN 'overdue' THEN DATE '2024-06-15' END - deadline AS INT)
        AS days_late
FROM trials
