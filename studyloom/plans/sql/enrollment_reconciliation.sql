-- uses: loaded_protocols, protocol_catalog_table, oversight_table
WITH ceilings AS (
    SELECT upper(regexp_replace(formattedProtocolNumber, '[ -]', '', 'g')) AS loose,
        max(CAST(accrualCeiling AS BIGINT)) AS accrual_ceiling
    FROM protocol_catalog_table
    WHERE accrualCeiling SIMILAR TO '[0-9]{1,9}'
    GROUP BY ALL
), recorded AS (
    SELECT upper(regexp_replace(protocol_number, '[ -]', '', 'g')) AS loose,
        max(CAST(current_enrollment AS BIGINT)) AS oversight_enrollment
    FROM oversight_table
    WHERE current_enrollment SIMILAR TO '[0-9]{1,9}'
    GROUP BY ALL
)
SELECT protocol_number, currentEnrollment, accrual_ceiling, oversight_enrollment,
    coalesce(currentEnrollment > accrual_ceiling, false) AS over_ceiling,
    coalesce(currentEnrollment <> oversight_enrollment, false) AS counts_differ
FROM (SELECT *, upper(regexp_replace(protocol_number, '[ -]', '', 'g')) AS loose FROM loaded_protocols)
LEFT JOIN ceilings USING (loose)
LEFT JOIN recorded USING (loose)
WHERE loose <> '' AND (over_ceiling OR counts_differ)
