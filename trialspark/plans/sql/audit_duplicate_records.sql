-- The ten most repeated site records of modeled locations, counting registry numbers.
SELECT nct_number, facility_name, facility_city, facility_state, facility_zip, facility_country,
       count(nct_number) AS occurrences
FROM locations
GROUP BY nct_number, facility_name, facility_city, facility_state, facility_zip, facility_country
HAVING count(nct_number) > 1
ORDER BY occurrences DESC, nct_number NULLS FIRST, facility_name NULLS FIRST, facility_city NULLS FIRST,
         facility_state NULLS FIRST, facility_zip NULLS FIRST, facility_country NULLS FIRST
LIMIT 10
