-- uses: registry_table
SELECT DISTINCT "TimeStamp" FROM registry_table
