-- uses: investigator_table, irb_study_table
WITH pairs AS (
    SELECT protocol_number, parentStudyID, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
        translate(concat(trim(piFirstName, ' '), ' ', trim(piLastName, ' ')), capitals, lower(capitals)) AS board_name,
        translate(concat(trim(firstName, ' '), ' ', trim(lastName, ' ')), capitals, lower(capitals)) AS own_name
    FROM investigator_table
    JOIN irb_study_table ON nullif(simplifiedParentStudyID, '') = @digits(protocol_number)
), distances AS (
    -- DuckDB measures edit distance in bytes, so each character is first replaced by a one-byte stand-in.
    SELECT *, CAST(levenshtein(
        array_to_string([chr(instr(board_name || own_name, c)::INT) FOR c IN string_split(board_name, '')], ''),
        array_to_string([chr(instr(board_name || own_name, c)::INT) FOR c IN string_split(own_name, '')], '')
    ) AS INT) AS edits
    FROM pairs
)
SELECT protocol_number, parentStudyID, board_name, first(own_name ORDER BY edits, own_name) AS closest_name,
    min(edits) AS distance
FROM distances
GROUP BY ALL
HAVING distance > 0
