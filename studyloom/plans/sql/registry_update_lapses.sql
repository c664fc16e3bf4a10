-- uses: loaded_protocols, registry_table
WITH updates AS (
    SELECT nctId, @iso_date(lastUpdateSubmitDate) AS first_day,
        [INTERVAL 1 YEAR, INTERVAL 1 MONTH, INTERVAL 1 DAY][len(string_split(lastUpdateSubmitDate, '-'))] AS period
    FROM registry_table
), running AS (
    SELECT protocol_number, ic, nct_number, tracker_accrual_status,
        CAST(max(first_day + period) AS DATE) - 1 AS updated_on
    FROM loaded_protocols JOIN updates ON nctId = nct_number
    WHERE tracker_accrual_status IN ('Pending', 'Open', 'On Hold', 'Closed to Accrual')
    GROUP BY ALL
)
SELECT *, CAST(DATE '2024-06-15' - CAST(updated_on + INTERVAL 1 YEAR AS DATE) AS INT) AS days_overdue
FROM running
WHERE days_overdue > 0
