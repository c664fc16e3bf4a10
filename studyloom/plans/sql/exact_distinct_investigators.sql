-- uses: protocol_calls, call_investigators
SELECT accrual_inst AS ic, fetch_month, count(DISTINCT [firstName, middleName, lastName]) AS people
FROM protocol_calls JOIN call_investigators USING (response_id),
    unnest([strftime(fetched_at, '%Y-%m'), 'all']) AS e(fetch_month)
WHERE is_found AND is_named
GROUP BY ALL
