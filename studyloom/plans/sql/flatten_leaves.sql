WITH RECURSIVE nodes AS (
    SELECT DISTINCT response_id, '' AS label, '' AS suffix, CAST([] AS UBIGINT[]) AS place, @json(body) AS node
    FROM protocol_details
    UNION ALL
    SELECT response_id, if(json_type(node) = 'OBJECT', child.key, label),
        if(json_type(node) = 'ARRAY', '_' || (CAST(child.key AS INT) + 1) || suffix, suffix),
        list_append(place, child.id), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT response_id, label || suffix AS leaf_name, last(node ->> '$' ORDER BY place) AS leaf_value
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL
