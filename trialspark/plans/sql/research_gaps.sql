-- How much each condition is studied, by large companies and overall.
WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
companies AS (
    SELECT DISTINCT sponsor FROM (
        SELECT * FROM cohort_trials
        QUALIFY row_number() OVER (PARTITION BY nct ORDER BY sponsor, title, start_year, start_month, phase, condition) = 1
    )
),
marked AS (
    SELECT lower(regexp_replace(trim(condition, ' '), ' +', ' ', 'g')) AS condition, CAST(start_date AS DATE) AS start_date,
           (SELECT sponsor FROM companies WHERE sponsor = lead_sponsor_agency) AS company,
           overall_status = 'Completed'
               AND nct_number IN (SELECT nct_number FROM interventions WHERE intervention_type = 'Drug') AS completed_drug
    FROM studies
)
SELECT condition, count(*) AS studies, count(company) AS large_company_studies, count(DISTINCT company) AS large_companies,
       count(*) FILTER (WHERE completed_drug) AS completed_drug_studies, max(start_date) AS latest_start
FROM marked WHERE condition <> '' GROUP BY condition
