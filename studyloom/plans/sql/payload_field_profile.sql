-- uses: protocol_calls
WITH kept AS (
    SELECT p FROM protocol_calls WHERE is_found AND response_id IN (SELECT response_id FROM @latest(protocol_details))
), members AS (
    SELECT member.key AS field_name, CAST(member.value AS VARCHAR) AS written, @string(member.value) AS content
    FROM kept, json_each(p) AS member
)
SELECT
    field_name,
    (SELECT count(*) FROM kept) - count(*) AS absent_count,
    count(*) FILTER (written = 'null') AS null_count,
    count(*) FILTER (written IN ('""', '[]', '{}')) AS blank_count,
    count(*) - null_count - blank_count AS filled_count,
    count(DISTINCT nullif(content, '')) AS distinct_strings
FROM members
GROUP BY field_name
