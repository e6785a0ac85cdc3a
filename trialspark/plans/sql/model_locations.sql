-- Modeled locations: every staged row, modeled columns in order.
SELECT nct_number,
       facility_name,
       facility_city,
       facility_state,
       facility_zip,
       facility_country,
       serialid
FROM locations
