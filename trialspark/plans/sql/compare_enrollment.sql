-- Enrollment figures of non-cohort-sponsor registry studies against cohort-sponsor studies.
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
cohort AS (
    SELECT nct AS nct_number, sponsor, title, start_year, start_month, phase, condition
    FROM cohort_trials
    QUALIFY row_number() OVER (
        PARTITION BY nct
        ORDER BY sponsor NULLS LAST, title NULLS LAST, start_year NULLS LAST,
                 start_month NULLS LAST, phase NULLS LAST, condition NULLS LAST) = 1
)
SELECT 'clinical studies main' AS dataset, min(enrollment) AS min_enrollment,
       max(enrollment) AS max_enrollment, avg(enrollment)::DOUBLE AS avg_enrollment
FROM studies
WHERE lead_sponsor_agency NOT IN (
    SELECT sponsor FROM cohort
    UNION
    SELECT lead_sponsor_agency FROM studies WHERE enrollment > 75000)
UNION ALL
SELECT 'cohort', min(enrollment), max(enrollment), avg(enrollment)::DOUBLE
FROM studies
WHERE lead_sponsor_agency IN (SELECT sponsor FROM cohort) AND enrollment <= 75000
