-- Mean days from start to completion of curated studies per phase.
WITH studies AS (
    SELECT nct_number, overall_status, enrollment, CAST(start_date AS DATE) AS start_date,
           CAST(completion_date AS DATE) AS completion_date, condition, phase,
           lead_sponsor_agency, lead_sponsor_agency_class, serialid
    FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT phase, count(*) AS studies, avg(date_diff('day', start_date, completion_date))::DOUBLE AS avg_duration_days
FROM studies
WHERE start_date IS NOT NULL AND completion_date IS NOT NULL AND completion_date >= start_date
GROUP BY phase
