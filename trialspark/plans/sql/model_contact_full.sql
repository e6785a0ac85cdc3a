-- Modeled contact_full: every staged row, modeled columns in order.
SELECT nct_number,
       first_name,
       middle_name,
       last_name,
       degrees,
       phone,
       phone_ext,
       email,
       serialid
FROM contacts
