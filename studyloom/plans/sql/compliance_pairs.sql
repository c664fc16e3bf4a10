-- uses: protocol_table, registry_table
SELECT
    protocol_number, firstName, middleName, lastName, accrual_inst AS ic, research_phase, nctId,
    blank_day IS NULL AS blanks_unknown,
    if(primary_completion_date = '', blank_day, @us_date(primary_completion_date)) AS due,
    if(firstSubmitDate = '', blank_day, @iso_date(firstSubmitDate)) AS first_day,
    if(lastUpdateSubmitDate = '', blank_day, @iso_date(lastUpdateSubmitDate)) AS last_day,
    if(primaryCompletionDate = '', blank_day, @iso_date(primaryCompletionDate)) AS rdue,
    tracker_accrual_status IS DISTINCT FROM 'Withdrawn' AS required,
    TIMESTAMP '2024-06-15 12:00:00' > due AS done,
    done AND TIMESTAMP '2024-06-15 12:00:00' < due + INTERVAL 1 YEAR
        AND (first_day > rdue + INTERVAL 1 YEAR OR last_day > rdue + INTERVAL 1 YEAR) AS within_year,
    done AND first_day > rdue + INTERVAL 1 YEAR AS first_late,
    done AND firstSubmitDate = '' AND lastUpdateSubmitDate = '' AS overdue,
    done AND (firstSubmitDate <> '' OR lastUpdateSubmitDate <> '') AS posted,
    done AND (first_day < rdue OR last_day < rdue) AS early
FROM (SELECT *, unnest([DATE '0001-01-01', NULL]) AS blank_day FROM protocol_table)
LEFT JOIN registry_table ON nctId = nct_number
WHERE study_type = 'Interventional'
