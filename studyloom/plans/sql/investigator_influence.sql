-- uses: loaded_protocols, call_investigators
WITH RECURSIVE members AS (
    SELECT DISTINCT protocol_number, [firstName, middleName, lastName] AS person, is_pi
    FROM loaded_protocols JOIN call_investigators USING (response_id)
    WHERE is_named
), people AS (
    SELECT person, count(*) OVER () AS n FROM members GROUP BY person
), edges AS (
    SELECT giver.person AS giver, taker.person AS taker,
        count(DISTINCT protocol_number) / sum(count(DISTINCT protocol_number)) OVER (PARTITION BY giver.person) AS share
    FROM members AS giver JOIN members AS taker USING (protocol_number)
    WHERE taker.is_pi AND giver.person IS DISTINCT FROM taker.person
    GROUP BY giver.person, taker.person
), ranks(step, person, score) AS (
    SELECT 0, person, 1 / n FROM people
    UNION ALL
    SELECT step + 1, person, 0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
    FROM (SELECT *, NOT EXISTS (FROM edges WHERE giver IS NOT DISTINCT FROM person) AS is_dead_end FROM people)
    JOIN ranks USING (person)
    LEFT JOIN (SELECT taker, sum(score * share) AS received FROM edges JOIN ranks ON person = giver GROUP BY taker)
        ON taker = person
    WHERE step < 20
)
SELECT person[1] AS firstName, person[2] AS middleName, person[3] AS lastName, score FROM ranks WHERE step = 20
