SELECT request_key AS list_name, entry ->> '$.protocolNumber' AS protocol_number
FROM (SELECT DISTINCT *, @json(body) AS doc FROM protocol_lists), unnest(@elements(doc -> '$.protocols')) AS e(entry)
WHERE http_status = 200 AND request_key IN ('active', '2020', '2021', '2022', '2023', '2024')
