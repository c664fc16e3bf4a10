-- uses: protocol_calls
SELECT asked.response_id, protocol_number, nct_number, asked.fetched_at,
    count(DISTINCT lookups.response_id) AS followups, min(lookups.fetched_at) AS first_followup_at
FROM protocol_calls AS asked
LEFT JOIN registry_studies AS lookups
    ON lookups.request_key = nct_number AND lookups.http_status = 200
    AND lookups.fetched_at BETWEEN asked.fetched_at AND asked.fetched_at + INTERVAL 24 HOUR
WHERE is_found AND nct_number SIMILAR TO 'NCT[0-9]{8}'
GROUP BY ALL
