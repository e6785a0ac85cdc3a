-- Share of each common status in the registry and among cohort-joined studies.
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
),
registry AS (
    SELECT overall_status, count(*) AS count,
           count(*) / (SELECT count(*) FROM studies) * 100 AS percent
    FROM studies GROUP BY overall_status
    HAVING count(*) * 100 > (SELECT count(*) FROM studies) * 2
),
joined AS (
    SELECT s.overall_status FROM studies s JOIN cohort c ON s.nct_number = c.nct_number
)
SELECT 'clinical studies main' AS dataset, overall_status, count, percent FROM registry
UNION ALL
SELECT 'cohort', overall_status, count(*), count(*) / (SELECT count(*) FROM joined) * 100
FROM joined
WHERE overall_status IN (SELECT overall_status FROM registry)
GROUP BY overall_status
