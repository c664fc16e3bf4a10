-- uses: loaded_protocols
WITH forms AS (
    SELECT ic, race,
        coalesce(TRY_CAST(p ->> ('$.enrollment_forms[0].total_' || race) AS BIGINT), 0) AS actual,
        coalesce(TRY_CAST(p ->> ('$.target_enrollments[0].total_' || race) AS BIGINT), 0) AS target
    FROM loaded_protocols,
        unnest(['american_indian', 'asian', 'black', 'hawaiian', 'more_than_one_race', 'white', 'unknowns']) AS e(race)
), totals AS (
    SELECT ic, race, CAST(sum(actual) AS BIGINT) AS enrolled,
        CAST(sum(target) FILTER (race <> 'unknowns') AS BIGINT) AS planned
    FROM forms
    GROUP BY ALL
)
SELECT *, enrolled / nullif(sum(enrolled) OVER (PARTITION BY ic), 0) AS enrolled_share FROM totals
