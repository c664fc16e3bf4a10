-- omits: id
SELECT TIMESTAMP '2024-06-15 12:00:00' AS "TimeStamp", * FROM publications
