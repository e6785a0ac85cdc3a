-- Curated studies per start year and sponsor class, with the class's share of its year.
WITH studies AS (
    SELECT nct_number, overall_status, enrollment, CAST(start_date AS DATE) AS start_date,
           CAST(completion_date AS DATE) AS completion_date, condition, phase,
           lead_sponsor_agency, lead_sponsor_agency_class, serialid
    FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
counted AS (
    SELECT CAST(year(start_date) AS INTEGER) AS start_year, lead_sponsor_agency_class, count(*) AS studies
    FROM studies WHERE start_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT start_year, lead_sponsor_agency_class, studies,
       studies / sum(studies) OVER (PARTITION BY start_year) AS class_share
FROM counted
