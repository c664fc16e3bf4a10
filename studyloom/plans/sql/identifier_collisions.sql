WITH identifiers(id_rule, cleaned, raw) AS (
    SELECT 'no_hyphens', replace(request_key, '-', ''), request_key FROM protocol_details
    UNION SELECT 'no_hyphens', replace(protocol_number, '-', ''), protocol_number FROM oversight_records
    UNION SELECT 'digits', @digits(parent_study_id), parent_study_id FROM irb_submissions
    UNION SELECT 'report', regexp_replace(rpid, '[ -]', '', 'g')[2:], rpid FROM project_reports
)
SELECT id_rule, cleaned, count(raw) AS raw_count, min(raw) AS least_raw, max(raw) AS greatest_raw
FROM identifiers
GROUP BY ALL
HAVING raw_count > 1
