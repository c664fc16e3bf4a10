-- uses: all_calls, protocol_key_discovery, protocol_table, review_table
WITH wanted(feed, request_key) AS (
    SELECT 'protocol_details', protocol_number FROM protocol_key_discovery
    UNION SELECT 'registry_studies', nct_number FROM protocol_table WHERE nct_number NOT IN ('', 'N/A', 'None')
    UNION SELECT unnest(['irb_details', 'review_lists']), request_key FROM initial_studies
    UNION SELECT 'review_details', ID FROM review_table WHERE ID <> ''
), last_calls AS (
    SELECT *, count(*) OVER (PARTITION BY feed, request_key) AS made
    FROM all_calls
    QUALIFY row_number() OVER (PARTITION BY feed, request_key ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT feed, request_key, if(made IS NULL, 'never_asked', 'failed') AS reason, coalesce(made, 0) AS calls,
    fetched_at AS last_fetched_at
FROM wanted LEFT JOIN last_calls USING (feed, request_key)
WHERE http_status IS NULL OR http_status IN (401, 429) OR http_status >= 500 OR (http_status = 200 AND doc IS NULL)
