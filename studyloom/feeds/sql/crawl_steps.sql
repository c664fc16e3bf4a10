WITH RECURSIVE tokens AS (
    SELECT request_key AS token, response_id, @json(body) AS doc,
        coalesce(http_status = 200 AND json_type(doc) = 'OBJECT', false) AS readable,
        CASE WHEN readable THEN nullif(doc ->> '$.nextPageToken', '') END AS next_token,
        CASE WHEN readable THEN len(@elements(doc -> '$.studies')) END AS studies
    FROM @latest(registry_pages)
), walk AS (
    SELECT token AS crawl, token, CAST([] AS VARCHAR[]) AS earlier FROM tokens WHERE starts_with(token, 'start-')
    UNION ALL
    SELECT crawl, next_token, list_append(earlier, token)
    FROM walk JOIN tokens USING (token)
    WHERE next_token IS NOT NULL AND NOT list_contains(earlier, token)
)
SELECT crawl, token, len(earlier) AS step, list_contains(earlier, token) AS again, response_id, readable, studies
FROM walk LEFT JOIN tokens USING (token)
