-- uses: protocol_table_extended, registry_table
SELECT protocol_number, nct_number, resultsPublishedCTGov, min(@iso_date(resultsFirstSubmitDate)) AS results_date,
    if(results_date IS NULL, 'claimed_not_found', 'found_not_claimed') AS issue
FROM protocol_table_extended JOIN registry_table ON nctId = nct_number
GROUP BY protocol_number, nct_number, resultsPublishedCTGov
HAVING coalesce(resultsPublishedCTGov SIMILAR TO '[yY][eE][sS]', false) = (results_date IS NULL)
