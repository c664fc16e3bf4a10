-- uses: call_pi_rows
WITH early_details AS (
    SELECT * FROM protocol_details WHERE fetched_at < TIMESTAMP '2024-05-01'
), texts AS (
    SELECT protocol_number, response_id, CAST(COLUMNS([
            'protocol_title', 'accrual_inst', 'accrual_status', 'coord_site', 'tracker_accrual_status',
            'research_type', 'research_phase', 'study_type', 'start_date_of_study', 'primary_completion_date',
            'date_first_part_enrolled', 'irb_name', 'z_number', 'nct_number', 'currentEnrollment', 'plannedEnrollment'
        ]) AS VARCHAR), string_agg(piName, '; ' ORDER BY piName) AS piName
    FROM call_pi_rows
    WHERE is_found
    GROUP BY ALL
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (protocol_number, response_id))))
)
SELECT DISTINCT
    protocol_number,
    CASE WHEN old.response_id IS NULL THEN 'added' WHEN new.response_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN field_name END AS field_name,
    CASE WHEN change_type = 'changed' THEN old.cell END AS old_value,
    CASE WHEN change_type = 'changed' THEN new.cell END AS new_value
FROM (FROM cells WHERE response_id IN (SELECT response_id FROM @latest(early_details))) AS old
FULL JOIN (FROM cells WHERE response_id IN (SELECT response_id FROM @latest(protocol_details))) AS new
    USING (protocol_number, field_name)
WHERE change_type <> 'changed' OR old.cell IS DISTINCT FROM new.cell
