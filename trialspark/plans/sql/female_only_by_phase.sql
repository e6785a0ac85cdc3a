-- Female-only curated studies per phase, without phase N/A or a missing phase.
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
eligibility AS (
    SELECT nct_number, eligibility_study_pop, eligibility_sampling_method, eligibility_criteria,
           eligibility_gender, eligibility_minimum_age, eligibility_maximum_age,
           eligibility_healthy_volunteers
    FROM clinical_studies_main
    QUALIFY row_number() OVER (
        PARTITION BY nct_number
        ORDER BY eligibility_study_pop NULLS LAST, eligibility_sampling_method NULLS LAST,
                 eligibility_criteria NULLS LAST, eligibility_gender NULLS LAST,
                 eligibility_minimum_age NULLS LAST, eligibility_maximum_age NULLS LAST,
                 eligibility_healthy_volunteers NULLS LAST) = 1
)
SELECT s.phase, count(*) AS female_count
FROM studies s JOIN eligibility e ON s.nct_number = e.nct_number
WHERE e.eligibility_gender = 'Female' AND s.phase <> 'N/A'
GROUP BY s.phase
