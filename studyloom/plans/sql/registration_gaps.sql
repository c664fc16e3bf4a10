-- uses: loaded_protocols, registry_table
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY nct_number) AS users,
        (SELECT count(*) FROM registry_table WHERE nctId = nct_number) AS entries
    FROM loaded_protocols
)
SELECT protocol_number, ic, nct_number, CASE
    WHEN coalesce(nct_number, '') IN ('', 'N/A', 'None') THEN 'no_number'
    WHEN nct_number NOT SIMILAR TO 'NCT[0-9]{8}' THEN 'malformed'
    WHEN entries = 0 THEN 'not_loaded'
    WHEN users > 1 THEN 'shared'
    WHEN entries > 1 THEN 'repeated'
END AS problem
FROM counted
WHERE problem IS NOT NULL
