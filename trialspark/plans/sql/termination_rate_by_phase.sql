-- Completed, terminated and withdrawn curated studies per phase, and the terminated share.
WITH studies AS (
    SELECT nct_number, overall_status, enrollment, CAST(start_date AS DATE) AS start_date,
           CAST(completion_date AS DATE) AS completion_date, condition, phase,
           lead_sponsor_agency, lead_sponsor_agency_class, serialid
    FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT phase, count(*) AS studies,
       count(*) FILTER (WHERE overall_status = 'Completed') AS completed,
       count(*) FILTER (WHERE overall_status = 'Terminated') AS terminated,
       count(*) FILTER (WHERE overall_status = 'Withdrawn') AS withdrawn,
       CASE WHEN count(*) FILTER (WHERE overall_status IN ('Completed', 'Terminated')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE overall_status = 'Terminated')::DOUBLE
                 / count(*) FILTER (WHERE overall_status IN ('Completed', 'Terminated')) END AS terminated_share
FROM studies
GROUP BY phase
