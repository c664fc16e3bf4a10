-- uses: call_pi_rows
-- omits: id
SELECT TIMESTAMP '2024-06-15 12:00:00' AS "TimeStamp",
    * EXCLUDE (response_id, fetched_at, http_status, p, code, has_protocol, is_found)
FROM call_pi_rows
WHERE is_found AND response_id IN (SELECT response_id FROM @latest(protocol_details))
