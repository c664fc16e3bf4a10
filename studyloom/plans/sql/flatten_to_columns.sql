WITH RECURSIVE calls AS (
    SELECT DISTINCT response_id, request_key, @json(body) AS node
    FROM irb_details
    WHERE http_status = 200 AND json_valid(body)
), nodes AS (
    SELECT response_id, '' AS label, '' AS suffix, CAST([] AS UBIGINT[]) AS place, node FROM calls
    UNION ALL
    SELECT response_id, if(json_type(node) = 'OBJECT', child.key, label),
        if(json_type(node) = 'ARRAY', '_' || (CAST(child.key AS INT) + 1) || suffix, suffix),
        list_append(place, child.id), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), leaves AS (
    SELECT response_id, label || suffix AS leaf, last(node ->> '$' ORDER BY place) AS cell
    FROM nodes
    WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
    GROUP BY ALL
)
PIVOT (SELECT * FROM calls LEFT JOIN leaves USING (response_id))
ON leaf IN (
    'parentStudyID', 'riskLevel', 'reportableNewInformation_category', 'reportableNewInformation_category_1',
    'ID_1', 'ID_2', 'name_1', 'name_2', 'pages_1', 'versions_1_1', 'versions_2_1', 'actions_1', 'serious'
)
USING max(cell)
GROUP BY response_id, request_key
