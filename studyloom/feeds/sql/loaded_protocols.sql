-- uses: call_pi_rows
SELECT DISTINCT * EXCLUDE (firstName, middleName, lastName, piName), accrual_inst AS ic
FROM call_pi_rows
WHERE is_found AND response_id IN (SELECT response_id FROM @latest(protocol_details))
