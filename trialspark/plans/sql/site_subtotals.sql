-- Studies and site records per city, state, country and overall.
SELECT CASE grouping(facility_country, facility_state, facility_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       facility_country, facility_state, facility_city, count(DISTINCT nct_number) AS studies, CAST(count(*) AS BIGINT) AS sites
FROM locations
GROUP BY ROLLUP (facility_country, facility_state, facility_city)
