-- The first 50 modeled sites by registry number and then every column, curated
-- to one row per registry number (lowest serialid first).
WITH sample AS (
    SELECT nct_number, facility_name, facility_city, facility_state, facility_zip, facility_country, serialid
    FROM locations
    ORDER BY nct_number NULLS LAST, facility_name NULLS LAST, facility_city NULLS LAST,
             facility_state NULLS LAST, facility_zip NULLS LAST, facility_country NULLS LAST, serialid NULLS LAST
    LIMIT 50
)
SELECT * FROM sample
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, facility_name NULLS LAST, facility_city NULLS LAST, facility_state NULLS LAST,
             facility_zip NULLS LAST, facility_country NULLS LAST) = 1
