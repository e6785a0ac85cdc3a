-- Preview of staged locations: facilities in Houston.
SELECT facility_name, facility_city FROM locations
WHERE facility_city = 'Houston'
ORDER BY nct_number NULLS FIRST, facility_name NULLS FIRST, facility_city NULLS FIRST
LIMIT 10
