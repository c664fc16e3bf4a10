-- uses: protocol_calls
SELECT DISTINCT
    response_id,
    person ->> '$.n.fn' AS firstName,
    person ->> '$.n.mn' AS middleName,
    person ->> '$.n.ln' AS lastName,
    coalesce((person ->> '$.r') = 'PI', false) AS is_pi,
    json_type(person, '$.n.ln') = 'VARCHAR' AS is_named
FROM protocol_calls, unnest(@elements(p -> '$.investigators')) AS e(person)
