-- Preview of staged responsible_parties: principal investigators of one affiliation.
SELECT * FROM responsible_parties
WHERE type = 'Principal Investigator' AND investigator_affiliation = 'Altrava Pharma'
ORDER BY nct_number NULLS FIRST, nct_number NULLS FIRST, name_title NULLS FIRST, organization NULLS FIRST, type NULLS FIRST, investigator_affiliation NULLS FIRST, investigator_full_name NULLS FIRST, investigator_title NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
