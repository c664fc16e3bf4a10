-- uses: all_calls
WITH ordered AS (
    SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS succeeded,
        count(*) FILTER (succeeded) OVER by_time AS successes, lead(fetched_at) OVER by_time AS next_at
    FROM all_calls
    WHERE feed IN ('protocol_details', 'registry_studies', 'irb_details')
    WINDOW by_time AS (PARTITION BY feed, request_key ORDER BY fetched_at, response_id)
)
SELECT feed, request_key, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
    last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM ordered
WHERE NOT succeeded
GROUP BY feed, request_key, successes
