-- uses: initial_studies
SELECT request_key, 'https://reviews.example/list?study=''' || request_key || '''' AS url, http_status, body,
    if(response_id IS NULL, 'not recorded', error_text) AS error_text
FROM initial_studies LEFT JOIN @latest(review_lists) USING (request_key)
