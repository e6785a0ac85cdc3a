-- Preview of staged collaborators: federal collaborators.
SELECT * FROM collaborators
WHERE collaborator_agency_class = 'U.S. Fed'
ORDER BY nct_number NULLS FIRST, nct_number NULLS FIRST, collaborator_agency NULLS FIRST, collaborator_agency_class NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
