WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY fetched_at, response_id)
        - row_number() OVER (PARTITION BY request_key, body ORDER BY fetched_at, response_id) AS island
    FROM (SELECT DISTINCT * FROM protocol_details WHERE http_status = 200 AND json_valid(body))
)
SELECT request_key, first(response_id ORDER BY fetched_at, response_id) AS response_id,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(*) AS calls,
    strlen(body) AS body_bytes
FROM ordered
GROUP BY request_key, body, island
