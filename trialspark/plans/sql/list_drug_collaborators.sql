-- Drug interventions with every collaborator of the same study, over modeled tables.
SELECT i.nct_number, i.intervention_type, i.intervention_name, c.collaborator_agency, c.collaborator_agency_class
FROM interventions i LEFT JOIN collaborators c ON i.nct_number = c.nct_number
WHERE i.intervention_type = 'Drug'
ORDER BY i.serialid, i.nct_number NULLS FIRST, i.intervention_type NULLS FIRST, i.intervention_name NULLS FIRST,
         c.collaborator_agency NULLS FIRST, c.collaborator_agency_class NULLS FIRST
LIMIT 12
