-- uses: compliance_study_detail
SELECT
    ic,
    CAST(sum(protocol_count) AS BIGINT) AS protocol_count,
    CAST(nullif(sum(COLUMNS('^(?:require|completed|within|results)_.*')) * (ic IS NOT NULL)::INT, 0) AS BIGINT) AS "\0"
FROM compliance_study_detail
GROUP BY ic
ORDER BY ic NULLS LAST
