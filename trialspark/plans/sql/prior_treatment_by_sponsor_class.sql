-- Per lead sponsor class: curated drug studies whose condition already had an
-- earlier completed drug study.
WITH studies AS (
    SELECT nct_number, overall_status, CAST(start_date AS DATE) AS start_date, condition,
           lead_sponsor_agency_class
    FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
ivs AS (
    SELECT nct_number, intervention_type FROM interventions
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
treated AS (
    SELECT condition, min(start_date) AS first_treated FROM studies
    WHERE overall_status = 'Completed' AND start_date IS NOT NULL
      AND nct_number IN (SELECT nct_number FROM ivs WHERE intervention_type = 'Drug')
    GROUP BY condition
),
flagged AS (
    SELECT s.lead_sponsor_agency_class,
           CASE WHEN s.condition IS NULL OR s.start_date IS NULL THEN NULL
                ELSE coalesce(t.first_treated < s.start_date, false) END AS has_prior
    FROM studies s
    LEFT JOIN treated t ON s.condition = t.condition
    WHERE s.nct_number IN (SELECT nct_number FROM ivs WHERE intervention_type = 'Drug')
)
SELECT lead_sponsor_agency_class, count(*) AS drug_studies, count(has_prior) AS known,
       count(*) FILTER (WHERE has_prior) AS with_prior_treatment,
       CASE WHEN count(has_prior) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE has_prior))::DOUBLE / count(has_prior) END AS prior_treatment_share
FROM flagged GROUP BY lead_sponsor_agency_class
