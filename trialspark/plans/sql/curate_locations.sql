-- Curated locations: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct_number,
       facility_name,
       facility_city,
       facility_state,
       facility_zip,
       facility_country,
       serialid
    FROM locations
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, facility_name NULLS LAST, facility_city NULLS LAST, facility_state NULLS LAST, facility_zip NULLS LAST, facility_country NULLS LAST) = 1
