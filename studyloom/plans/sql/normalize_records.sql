WITH RECURSIVE calls AS (
    SELECT DISTINCT response_id, @json(body) AS doc, @payload(doc) AS listed FROM review_lists WHERE http_status = 200
), nodes AS (
    SELECT response_id, CAST(child.key AS INT) + 1 AS record_no, CAST(NULL AS VARCHAR) AS column_name,
        child.value AS node
    FROM calls, json_each(listed) AS child
    WHERE json_type(listed) = 'ARRAY' AND child.type = 'OBJECT'
    UNION ALL
    SELECT response_id, record_no, concat_ws('.', column_name, child.key), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) = 'OBJECT'
)
SELECT response_id, record_no, column_name, node ->> '$' AS cell FROM nodes WHERE json_type(node) <> 'OBJECT'
