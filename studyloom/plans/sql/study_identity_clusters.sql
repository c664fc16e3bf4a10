-- uses: protocol_table, registry_entries
WITH RECURSIVE given(one, other) AS (
    SELECT protocol_number, protocol_number FROM protocol_table
    UNION SELECT protocol_number, nct_number FROM protocol_table WHERE nct_number SIMILAR TO 'NCT[0-9]{8}'
    UNION SELECT nctId, unnest([request_key, ids ->> '$.orgStudyIdInfo.id'] || (ids ->> '$.secondaryIdInfos[*].id'))
    FROM registry_entries
    WHERE origin = 'keyed'
), cleaned AS (
    SELECT replace(one, '-', '') AS a, replace(other, '-', '') AS b FROM given WHERE a <> '' AND b <> ''
), links AS (
    SELECT a, b FROM cleaned UNION ALL SELECT b, a FROM cleaned
), reach(study_identifier, origin) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, origin FROM reach JOIN links ON a = study_identifier WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT study_identifier, min(origin) AS cluster_id FROM reach GROUP BY ALL)
