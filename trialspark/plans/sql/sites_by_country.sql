-- Site records and distinct studies per staged site country.
SELECT facility_country, count(DISTINCT serialid) AS site_records, count(DISTINCT nct_number) AS studies
FROM locations
GROUP BY facility_country
