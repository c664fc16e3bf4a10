-- uses: registry_entries
SELECT year(completed) AS completion_year, list(reported - completed ORDER BY reported - completed) AS delays
FROM (
    SELECT DISTINCT nctId, @iso_date(primaryCompletionDate) AS completed, @iso_date(resultsFirstSubmitDate) AS reported
    FROM registry_entries
    WHERE origin = 'bulk' AND completed IS NOT NULL AND reported IS NOT NULL
)
GROUP BY ALL
