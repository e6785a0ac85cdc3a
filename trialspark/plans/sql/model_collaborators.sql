-- Modeled collaborators: every staged row, modeled columns in order.
SELECT nct_number,
       collaborator_agency,
       collaborator_agency_class,
       serialid
FROM collaborators
