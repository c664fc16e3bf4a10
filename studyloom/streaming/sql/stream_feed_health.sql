-- uses: all_calls
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (coalesce(http_status, 0) NOT BETWEEN 200 AND 299) AS failures,
    avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM all_calls
WHERE feed IN ('protocol_details', 'registry_studies', 'irb_details')
GROUP BY ALL
