-- uses: study_links
WITH RECURSIVE reach(study_id, origin) AS (
    SELECT a, a FROM study_links
    UNION
    SELECT b, origin FROM reach JOIN study_links ON a = study_id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT study_id, min(origin) AS group_id FROM reach GROUP BY ALL)
