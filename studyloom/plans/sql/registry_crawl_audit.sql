-- uses: crawl_steps
SELECT
    crawl,
    arg_max(
        CASE WHEN again THEN 'loop' WHEN readable THEN 'complete' WHEN NOT readable THEN 'failed' ELSE 'missing' END,
        step
    ) AS outcome,
    CASE WHEN outcome <> 'complete' THEN arg_max(token, step) END AS stop_token,
    count(*) FILTER (readable AND NOT again) AS page_count,
    CAST(coalesce(sum(studies) FILTER (NOT again), 0) AS BIGINT) AS study_count
FROM crawl_steps
GROUP BY crawl
