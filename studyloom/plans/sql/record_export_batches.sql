-- uses: list_entries
WITH asked AS (
    SELECT record, (row_number() OVER (ORDER BY record) - 1) // 51 + 1 AS batch_no
    FROM (SELECT DISTINCT protocol_number AS record FROM list_entries WHERE list_name = 'active')
    WHERE record IS NOT NULL
)
SELECT batch_no, min(record) AS first_record, max(record) AS last_record, count(DISTINCT record) AS records_asked,
    count(DISTINCT protocol_number) AS records_found, count(protocol_number) AS rows_returned
FROM asked LEFT JOIN oversight_records ON protocol_number = record
GROUP BY ALL
