-- uses: loaded_protocols, registry_entries
WITH own AS (
    SELECT protocol_number,
        list_distinct([lower(w) FOR w IN regexp_extract_all(protocol_title, '[A-Za-z0-9]+')]) AS words
    FROM loaded_protocols
    WHERE coalesce(nct_number, '') NOT SIMILAR TO 'NCT[0-9]{8}'
), listed AS (
    SELECT DISTINCT nctId, title, list_distinct([lower(w) FOR w IN regexp_extract_all(title, '[A-Za-z0-9]+')]) AS words
    FROM registry_entries
    WHERE origin = 'bulk'
), pairs AS (
    SELECT protocol_number, nctId, count(*) / (own_size + listed_size - count(*)) AS share
    FROM (SELECT protocol_number, len(words) AS own_size, unnest(words) AS word FROM own)
    JOIN (SELECT nctId, title, len(words) AS listed_size, unnest(words) AS word FROM listed) USING (word)
    GROUP BY protocol_number, nctId, title, own_size, listed_size
)
SELECT protocol_number, nctId, max(share) AS similarity FROM pairs WHERE share >= 0.8 GROUP BY ALL
