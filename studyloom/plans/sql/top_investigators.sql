-- uses: protocol_table
WITH workloads AS (
    SELECT accrual_inst AS ic, firstName, middleName, lastName, count(*) AS protocols,
        count(*) FILTER (tracker_accrual_status = 'Open') AS open_protocols,
        CAST(sum(coalesce(currentEnrollment, 0)) AS BIGINT) AS enrolled
    FROM protocol_table
    GROUP BY ALL
)
SELECT ic, CAST(row_number() OVER busiest AS INT) AS place, * EXCLUDE (ic)
FROM workloads
WINDOW busiest AS (PARTITION BY ic ORDER BY open_protocols DESC, enrolled DESC, lastName, firstName, middleName)
QUALIFY place <= 10
