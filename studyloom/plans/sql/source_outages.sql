-- uses: all_calls
WITH marked AS (
    SELECT feed, CAST(fetched_at AS DATE) AS fetch_day,
        coalesce(http_status IN (401, 429) OR http_status >= 500, true) AS failed,
        avg(CAST(failed AS INT)) OVER (PARTITION BY feed) AS usual_rate
    FROM all_calls
)
SELECT feed, fetch_day, count(*) AS calls, count(*) FILTER (failed) AS failures, usual_rate
FROM marked
GROUP BY feed, fetch_day, usual_rate
HAVING failures > calls * usual_rate + 4 * sqrt(calls * usual_rate * (1 - usual_rate))
