-- uses: results_reporting_status, investigator_table
SELECT firstName, middleName, lastName,
    count(*) FILTER (standing = 'overdue') AS overdue, count(*) FILTER (standing = 'pending') AS due_soon,
    min(deadline) AS first_deadline,
    string_agg(protocol_number, ',' ORDER BY deadline, protocol_number) AS protocol_numbers
FROM results_reporting_status JOIN investigator_table USING (protocol_number)
WHERE standing = 'overdue' OR (standing = 'pending' AND deadline <= DATE '2024-09-13')
GROUP BY ALL
