-- uses: loaded_protocols, protocol_catalog_table
WITH compared AS (
    SELECT protocol_number, unnest(['tracker_accrual_status', 'research_phase', 'study_type']) AS field_name,
        unnest([tracker_accrual_status, research_phase, study_type]) AS protocol_value,
        unnest([protocolStatus, protocolPhase, protocolCategory]) AS catalog_value
    FROM loaded_protocols JOIN protocol_catalog_table
        ON nullif(upper(regexp_replace(protocol_number, '[ -]', '', 'g')), '')
            = upper(regexp_replace(formattedProtocolNumber, '[ -]', '', 'g'))
)
SELECT DISTINCT *
FROM compared
WHERE lower(trim(protocol_value, ' ')) NOT IN ('', lower(trim(catalog_value, ' '))) AND trim(catalog_value, ' ') <> ''
