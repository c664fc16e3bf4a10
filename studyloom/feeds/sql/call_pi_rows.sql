-- uses: protocol_calls, call_investigators, list_entries
SELECT DISTINCT
    protocol_calls.*,
    replace(protocol_number, '-', '') AS simpleProtocolNumber,
    simpleProtocolNumber AS simplifiedProtocolNumber,
    firstName, lastName, middleName,
    concat_ws(' ', coalesce(firstName, 'None'), coalesce(middleName, 'None'), coalesce(lastName, 'None')) AS piName
FROM protocol_calls JOIN call_investigators USING (response_id)
WHERE is_pi AND protocol_number IN (SELECT protocol_number FROM list_entries)
