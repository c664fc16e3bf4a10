-- uses: loaded_protocols
WITH funded AS (
    SELECT protocol_number, nullif(regexp_extract(regexp_replace(z_number, '[ -]', '', 'g'), '(?s)^(.*)..$', 1), '')
        AS project
    FROM loaded_protocols
)
SELECT protocol_number, project, count(DISTINCT report_id) AS reports, max(fiscal_year) AS last_fiscal_year,
    count(DISTINCT pub_id) AS papers, max(published_on) AS last_published_on
FROM funded
LEFT JOIN project_reports ON project = regexp_extract(regexp_replace(rpid, '[ -]', '', 'g'), '(?s)^.(.*)..$', 1)
LEFT JOIN publications USING (report_id)
GROUP BY ALL
