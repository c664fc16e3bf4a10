WITH RECURSIVE records AS (
    SELECT response_id, CAST(row_number() OVER (PARTITION BY response_id ORDER BY child.id) AS INT) AS record_no,
        child.value AS node
    FROM (SELECT DISTINCT response_id, @json(body) AS doc FROM review_lists), json_each(doc) AS child
    QUALIFY json_type(doc) = 'ARRAY' OR (json_type(doc) = 'OBJECT' AND record_no = 1)
), nodes AS (
    SELECT response_id, record_no, '' AS label, '' AS suffix, CAST([] AS UBIGINT[]) AS place, node FROM records
    UNION ALL
    SELECT response_id, record_no, if(json_type(node) = 'OBJECT', child.key, label),
        if(json_type(node) = 'ARRAY', '_' || (CAST(child.key AS INT) + 1) || suffix, suffix),
        list_append(place, child.id), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT response_id, record_no, label || suffix AS leaf_name, last(node ->> '$' ORDER BY place) AS leaf_value
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL
