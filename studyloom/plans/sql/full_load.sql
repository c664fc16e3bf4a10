-- uses: investigator_table, registry_table, irb_study_table, oversight_table, publication_table, report_table
WITH sizes(table_name, first_id, row_count) AS (
    SELECT 'protocol_table', 1, count(*) FROM protocol_table
    UNION ALL SELECT 'investigator_table', 1, count(*) FROM investigator_table
    UNION ALL SELECT 'registry_table', 1, count(*) FROM registry_table
    UNION ALL SELECT 'irb_study_table', 1, count(*) FROM irb_study_table
    UNION ALL SELECT 'oversight_table', 1, count(*) FROM oversight_table
    UNION ALL SELECT 'publication_table', 0, count(*) FROM publication_table
    UNION ALL SELECT 'report_table', 0, count(*) FROM report_table
)
SELECT
    table_name, row_count,
    CASE WHEN row_count > 0 THEN CAST(first_id AS BIGINT) END AS min_id,
    min_id + row_count - 1 AS max_id,
    CASE WHEN row_count > 0 THEN TIMESTAMP '2024-06-15 12:00:00' END AS "TimeStamp"
FROM sizes
