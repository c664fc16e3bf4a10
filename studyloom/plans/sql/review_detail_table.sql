-- uses: review_table, usable_review_details
-- omits: row_id
SELECT details.* EXCLUDE (request_key)
FROM review_table JOIN usable_review_details AS details ON request_key = ID
WHERE ID <> ''
