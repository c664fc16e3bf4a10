-- uses: results_reporting_status
WITH months AS (
    SELECT *, CAST(unnest(generate_series(DATE '2020-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE)
        AS month_start
    FROM results_reporting_status
    WHERE standing NOT IN ('unregistered', 'no_deadline')
), backlog AS (
    SELECT ic, month_start, count(*) FILTER (deadline < month_start) AS due_count,
        count(*) FILTER (deadline < month_start AND coalesce(results_date >= month_start, true)) AS overdue_count
    FROM months
    GROUP BY ALL
)
SELECT *, overdue_count - lag(overdue_count) OVER (PARTITION BY ic ORDER BY month_start) AS overdue_change
FROM backlog
