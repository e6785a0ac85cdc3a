-- Completed studies per collaborator agency class, over curated studies and
-- curated collaborators (one row per registry number, lowest serialid wins).
WITH studies AS (
    SELECT nct_number, overall_status
    FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
collabs AS (
    SELECT nct_number, collaborator_agency_class
    FROM collaborators
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT c.collaborator_agency_class, count(*) AS completed
FROM studies s
JOIN collabs c ON s.nct_number = c.nct_number
WHERE s.overall_status = 'Completed'
GROUP BY c.collaborator_agency_class
ORDER BY completed DESC
