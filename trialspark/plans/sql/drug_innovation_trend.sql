-- Drugs tested per start year, and those first tested in that year.
WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
cohort AS (
    SELECT sponsor FROM cohort_trials
    QUALIFY row_number() OVER (
        PARTITION BY nct
        ORDER BY sponsor NULLS LAST, title NULLS LAST, start_year NULLS LAST,
                 start_month NULLS LAST, phase NULLS LAST, condition NULLS LAST) = 1
),
drugs AS (
    SELECT nct_number, lower(regexp_replace(trim(intervention_name, ' '), ' +', ' ', 'g')) AS drug
    FROM interventions
    WHERE lower(regexp_replace(trim(intervention_type, ' '), ' +', ' ', 'g')) = 'drug'
),
tests AS (
    SELECT drug, year(CAST(start_date AS DATE)) AS start_year,
           lead_sponsor_agency IN (SELECT sponsor FROM cohort WHERE sponsor IS NOT NULL) AS large
    FROM studies JOIN drugs USING (nct_number)
    WHERE start_date IS NOT NULL AND drug NOT IN ('', 'placebo')
),
firsts AS (SELECT drug, min(start_year) AS first_year FROM tests GROUP BY drug)
SELECT CAST(start_year AS INTEGER) AS start_year, count(DISTINCT drug) AS drugs_tested,
       count(DISTINCT drug) FILTER (WHERE start_year = first_year) AS new_drugs,
       count(DISTINCT drug) FILTER (WHERE start_year = first_year AND large) AS new_large_company_drugs
FROM tests JOIN firsts USING (drug)
GROUP BY start_year
