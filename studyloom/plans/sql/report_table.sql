-- omits: id
SELECT TIMESTAMP '2024-06-15 12:00:00' AS "TimeStamp", *, regexp_replace(rpid, '[ -]', '', 'g')[2:] AS RPID_FORMATTED
FROM project_reports
