-- Curated clinical_studies_main: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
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
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, org_study_id NULLS LAST, secondary_id NULLS LAST, official_title NULLS LAST, brief_summary NULLS LAST, overall_status NULLS LAST, enrollment NULLS LAST, enrollment_type NULLS LAST, start_date NULLS LAST, completion_date NULLS LAST, condition NULLS LAST, number_of_arms NULLS LAST, number_of_groups NULLS LAST, phase NULLS LAST, study_type NULLS LAST, study_design NULLS LAST, first_received_date NULLS LAST, verification_date NULLS LAST, lead_sponsor_agency NULLS LAST, lead_sponsor_agency_class NULLS LAST, official_full_name NULLS LAST, overall_official_affiliation NULLS LAST) = 1
