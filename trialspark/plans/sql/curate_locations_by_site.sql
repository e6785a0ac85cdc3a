-- Sites deduplicated on their natural key; the lowest serialid survives.
SELECT nct_number, facility_name, facility_city, facility_state, facility_zip, facility_country, serialid
FROM locations
QUALIFY row_number() OVER (
    PARTITION BY nct_number, facility_name, facility_city, facility_state, facility_zip, facility_country
    ORDER BY serialid) = 1
