-- For each curated cohort trial listed in the registry: was there an earlier
-- completed drug study of the same condition?
WITH studies AS (
    SELECT nct_number, overall_status, enrollment, CAST(start_date AS DATE) AS start_date,
           CAST(completion_date AS DATE) AS completion_date, condition, phase,
           lead_sponsor_agency, lead_sponsor_agency_class, serialid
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
ivs AS (
    SELECT nct_number, intervention_type FROM interventions
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
treated AS (
    SELECT s.nct_number, s.condition, s.start_date FROM studies s
    WHERE s.overall_status = 'Completed' AND s.start_date IS NOT NULL
      AND s.nct_number IN (SELECT nct_number FROM ivs WHERE intervention_type = 'Drug')
)
SELECT s.nct_number, s.condition, s.start_date,
       CASE WHEN s.condition IS NULL OR s.start_date IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM treated t
                         WHERE t.condition = s.condition AND t.start_date < s.start_date
                           AND t.nct_number <> s.nct_number) END AS has_prior_treatment
FROM studies s
WHERE s.nct_number IN (SELECT nct_number FROM cohort)
