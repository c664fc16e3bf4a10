-- uses: protocol_table, irb_study_table, protocol_catalog_table, oversight_table
WITH identifiers(feed, raw) AS (
    SELECT 'protocol', protocol_number FROM protocol_table
    UNION SELECT 'irb', parentStudyID FROM irb_study_table
    UNION SELECT 'catalog', formattedProtocolNumber FROM protocol_catalog_table
    UNION SELECT 'oversight', protocol_number FROM oversight_table
)
SELECT
    @digits(raw) AS study_digits,
    min(raw) FILTER (feed = 'protocol') AS protocol_number,
    min(raw) FILTER (feed = 'irb') AS irb_id,
    min(raw) FILTER (feed = 'catalog') AS catalog_id,
    min(raw) FILTER (feed = 'oversight') AS oversight_id,
    CAST(count(DISTINCT feed) AS INT) AS feeds,
    count(*) > feeds AS ambiguous
FROM identifiers
WHERE study_digits <> ''
GROUP BY study_digits
