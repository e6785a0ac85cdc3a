-- Modeled contacts: every staged row, modeled columns in order.
SELECT nct_number,
       last_name,
       phone,
       phone_ext,
       email,
       serialid
FROM contacts
