-- Terminated studies per collaborator agency class over curated tables.
WITH studies AS (
    SELECT nct_number, org_study_id, secondary_id, official_title, brief_summary, overall_status,
           enrollment, enrollment_type, CAST(start_date AS DATE) AS start_date,
           CAST(completion_date AS DATE) AS completion_date, condition, number_of_arms,
           number_of_groups, phase, study_type, study_design,
           CAST(first_received_date AS DATE) AS first_received_date,
           CAST(verification_date AS DATE) AS verification_date, lead_sponsor_agency,
           lead_sponsor_agency_class, overall_official_last_name AS official_full_name,
           overall_official_affiliation, serialid
    FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
collabs AS (
    SELECT * FROM collaborators
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT c.collaborator_agency_class, count(*) AS terminated
FROM studies s JOIN collabs c ON s.nct_number = c.nct_number
WHERE s.overall_status = 'Terminated'
GROUP BY c.collaborator_agency_class
