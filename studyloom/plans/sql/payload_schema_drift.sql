-- uses: all_calls
WITH RECURSIVE nodes AS (
    SELECT feed, response_id, fetched_at, '$' AS json_path, doc AS node
    FROM all_calls
    WHERE http_status = 200 AND doc IS NOT NULL
    UNION ALL
    SELECT feed, response_id, fetched_at, json_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT
    feed, json_path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node))
    END AS json_type,
    count(DISTINCT response_id) AS calls, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes
GROUP BY ALL
