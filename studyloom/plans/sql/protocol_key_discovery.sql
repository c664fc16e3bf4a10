-- uses: list_entries
SELECT
    protocol_number,
    bool_or(list_name = 'active') AS is_active,
    min(TRY_CAST(list_name AS INT)) AS first_year,
    max(TRY_CAST(list_name AS INT)) AS last_year,
    CAST(count(DISTINCT list_name) AS INT) AS list_count
FROM list_entries
WHERE protocol_number IS NOT NULL
GROUP BY ALL
