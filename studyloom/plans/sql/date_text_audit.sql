-- uses: loaded_protocols, registry_table
WITH dates AS (
    SELECT field_name, written, @us_date(written) AS parsed, false AS is_short
    FROM loaded_protocols UNPIVOT INCLUDE NULLS (
        written FOR field_name IN (start_date_of_study, primary_completion_date, date_first_part_enrolled)
    )
    UNION ALL
    SELECT field_name, written, @iso_date(written), written NOT LIKE '%-%-%'
    FROM registry_table UNPIVOT INCLUDE NULLS (
        written FOR field_name IN (firstSubmitDate, primaryCompletionDate, lastUpdateSubmitDate, resultsFirstSubmitDate)
    )
)
SELECT
    field_name,
    count(*) FILTER (written IS NULL) AS null_count,
    count(*) FILTER (written = '') AS blank_count,
    count(parsed) FILTER (NOT is_short) AS full_count,
    count(parsed) FILTER (is_short) AS partial_count,
    count(*) FILTER (written <> '' AND parsed IS NULL) AS bad_count,
    min(parsed) AS earliest,
    max(parsed) AS latest
FROM dates
GROUP BY ALL
