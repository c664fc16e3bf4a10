-- uses: protocol_key_discovery, registry_table, irb_study_table, review_table, usable_review_details
SELECT 'protocols' AS feed, count(*) AS entries, count(DISTINCT protocol_number) AS distinct_keys, (
    SELECT count(*) FROM protocol_calls JOIN protocol_key_discovery USING (protocol_number)
    WHERE is_found AND response_id IN (SELECT response_id FROM @latest(protocol_details))
) AS loaded_keys
FROM list_entries
UNION ALL
SELECT 'registry', count(*), count(DISTINCT nct_number) FILTER (nct_number NOT IN ('', 'N/A', 'None')),
    (SELECT count(*) FROM registry_table)
FROM protocol_table
UNION ALL
SELECT 'irb', count(*), (SELECT count(*) FROM initial_studies), (SELECT count(*) FROM irb_study_table)
FROM irb_submissions
UNION ALL
SELECT 'reviews', count(*), count(DISTINCT nullif(ID, '')), count(DISTINCT nullif(request_key, ''))
FROM review_table LEFT JOIN usable_review_details ON request_key = ID
