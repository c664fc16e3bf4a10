-- uses: loaded_protocols, registry_table
WITH trials AS (
    SELECT protocol_number, ic, nct_number, @us_date(date_first_part_enrolled) AS enrolled_on,
        min(@iso_date(firstSubmitDate)) AS registered_on, count(nctId) AS entries
    FROM loaded_protocols LEFT JOIN registry_table ON nctId = nct_number
    WHERE study_type = 'Interventional'
    GROUP BY ALL
)
SELECT * EXCLUDE (entries), CAST(registered_on - enrolled_on AS INT) AS days_after, CASE
    WHEN entries = 0 THEN 'unregistered'
    WHEN registered_on <= enrolled_on THEN 'prospective'
    WHEN registered_on <= enrolled_on + 21 THEN 'in_time'
    WHEN registered_on > enrolled_on + 21 THEN 'late'
    ELSE 'no_date'
END AS standing
FROM trials
WHERE enrolled_on <= DATE '2024-06-15'
