SELECT *, @json(body) AS doc
FROM (
    SELECT 'protocol_lists' AS feed, * FROM protocol_lists
    UNION SELECT 'protocol_details', * FROM protocol_details
    UNION SELECT 'registry_studies', * FROM registry_studies
    UNION SELECT 'registry_pages', * FROM registry_pages
    UNION SELECT 'irb_details', * FROM irb_details
    UNION SELECT 'review_lists', * FROM review_lists
    UNION SELECT 'review_details', * FROM review_details
    UNION SELECT 'catalog_batches', * FROM catalog_batches
)
