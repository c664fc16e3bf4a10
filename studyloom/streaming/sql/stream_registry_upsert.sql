-- uses: registry_entries
SELECT * EXCLUDE (origin, place, ids, first_submit_or_blank)
FROM registry_entries
WHERE origin = 'keyed'
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
