-- Completed studies without posted or published results.
WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
flagged AS (
    SELECT CAST(year(CAST(completion_date AS DATE)) AS INTEGER) AS completion_year, lead_sponsor_agency_class,
           nct_number IN (SELECT nct_number FROM clinical_results WHERE nct_number IS NOT NULL) AS is_posted,
           nct_number IN (
               SELECT nct_number FROM results_reference
               WHERE nct_number IS NOT NULL AND (citation IS NOT NULL OR pmid IS NOT NULL)) AS is_published
    FROM studies WHERE overall_status = 'Completed' AND completion_date IS NOT NULL
)
SELECT completion_year, lead_sponsor_agency_class, count(*) AS completed,
       count(*) FILTER (WHERE is_posted) AS posted, count(*) FILTER (WHERE is_published) AS published,
       count(*) FILTER (WHERE NOT is_posted AND NOT is_published) AS unreported,
       count(*) FILTER (WHERE NOT is_posted AND NOT is_published) / count(*) AS unreported_share
FROM flagged GROUP BY ALL
