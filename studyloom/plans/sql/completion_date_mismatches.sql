-- uses: protocol_table, registry_table
WITH pairs AS (
    SELECT DISTINCT protocol_number, nct_number, @us_date(primary_completion_date) AS protocol_date,
        primaryCompletionDate AS registry_text, @iso_date(registry_text) AS starts,
        [INTERVAL 1 YEAR, INTERVAL 1 MONTH, INTERVAL 1 DAY][len(string_split(registry_text, '-'))] AS span,
        CAST(starts + span AS DATE) - 1 AS ends
    FROM protocol_table JOIN registry_table ON nctId = nct_number
)
SELECT protocol_number, nct_number, protocol_date, registry_text,
    CAST(protocol_date - if(protocol_date < starts, starts, ends) AS INT) AS gap_days
FROM pairs
WHERE protocol_date NOT BETWEEN starts AND ends
