-- Modeled clinical_studies_main: every staged row, modeled columns in order.
SELECT nct_number,
       org_study_id,
       secondary_id,
       official_title,
       brief_summary,
       overall_status,
       enrollment,
       enrollment_type,
       CAST(start_date AS DATE) AS start_date,
       CAST(completion_date AS DATE) AS completion_date,
       condition,
       number_of_arms,
       number_of_groups,
       phase,
       study_type,
       study_design,
       CAST(first_received_date AS DATE) AS first_received_date,
       CAST(verification_date AS DATE) AS verification_date,
       lead_sponsor_agency,
       lead_sponsor_agency_class,
       overall_official_last_name AS official_full_name,
       overall_official_affiliation,
       serialid
FROM clinical_studies_main
