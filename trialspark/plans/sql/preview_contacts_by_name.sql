-- Preview of staged contacts: contacts named after an organization.
SELECT * FROM contacts
WHERE last_name = 'Altrava Pharma'
ORDER BY nct_number NULLS FIRST, nct_number NULLS FIRST, first_name NULLS FIRST, middle_name NULLS FIRST, last_name NULLS FIRST, degrees NULLS FIRST, phone NULLS FIRST, phone_ext NULLS FIRST, email NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
