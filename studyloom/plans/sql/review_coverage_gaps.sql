-- uses: loaded_protocols, review_table
SELECT protocol_number, ic, if(count(parentStudyID) = 0, 'no_review', 'not_approved') AS finding,
    count(parentStudyID) AS reviews
FROM loaded_protocols LEFT JOIN review_table ON nullif(@digits(parentStudyID), '') = @digits(protocol_number)
WHERE tracker_accrual_status = 'Open'
GROUP BY protocol_number, ic
HAVING count(*) FILTER (state ILIKE 'approved') = 0
