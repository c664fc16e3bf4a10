-- uses: review_detail_table
WITH durations AS (
    SELECT submissionType, coalesce(srExpeditedReviewSubmittedDate, '') <> '' AS expedited,
        CAST(year(@iso_date(dateApproved)) AS INT) AS approval_year,
        CAST(@iso_date(dateApproved) - @iso_date(srSubmittedDate) AS INT) AS took
    FROM (SELECT DISTINCT * FROM review_detail_table)
)
SELECT submissionType, expedited, approval_year, count(*) AS reviews, avg(took) AS mean_days,
    list(took ORDER BY took)[(reviews + 1) // 2] AS median_days,
    list(took ORDER BY took)[(9 * reviews + 9) // 10] AS p90_days
FROM durations
WHERE took >= 0
GROUP BY submissionType, expedited, approval_year
