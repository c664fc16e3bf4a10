WITH claims AS (
    SELECT DISTINCT institute, fiscal_year, pub_id, most_cited
    FROM (SELECT *, max(citations) OVER (PARTITION BY pub_id) AS most_cited FROM publications)
    JOIN project_reports USING (report_id)
), costs AS (
    SELECT institute, fiscal_year, count(*) AS reports, CAST(sum(total_cost) AS DECIMAL(24, 2)) AS total_cost
    FROM project_reports
    GROUP BY ALL
)
SELECT costs.*, count(pub_id) AS papers, CAST(coalesce(sum(most_cited), 0) AS BIGINT) AS citations,
    CAST(total_cost AS DOUBLE) / nullif(papers, 0) AS cost_per_paper
FROM costs LEFT JOIN claims
    ON costs.institute IS NOT DISTINCT FROM claims.institute
    AND costs.fiscal_year IS NOT DISTINCT FROM claims.fiscal_year
GROUP BY costs.institute, costs.fiscal_year, reports, total_cost
