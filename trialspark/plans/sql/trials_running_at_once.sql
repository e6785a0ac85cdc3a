-- The most studies of one sponsor and condition that run on one day, by counting at every start.
WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
dated AS (
    SELECT lead_sponsor_agency, condition, CAST(start_date AS DATE) AS first_day, CAST(completion_date AS DATE) AS last_day
    FROM studies WHERE start_date <= completion_date
),
running AS (
    SELECT s.lead_sponsor_agency, s.condition, s.first_day, count(*) AS studies
    FROM (SELECT DISTINCT lead_sponsor_agency, condition, first_day FROM dated) s
    JOIN dated d ON s.lead_sponsor_agency IS NOT DISTINCT FROM d.lead_sponsor_agency
        AND s.condition IS NOT DISTINCT FROM d.condition AND s.first_day BETWEEN d.first_day AND d.last_day
    GROUP BY ALL
),
peaks AS (
    SELECT * FROM running
    QUALIFY row_number() OVER (PARTITION BY lead_sponsor_agency, condition ORDER BY studies DESC, first_day) = 1
)
SELECT p.lead_sponsor_agency, p.condition, count(*) AS studies, any_value(p.studies) AS most_at_once, any_value(p.first_day) AS first_day
FROM peaks p JOIN dated d ON p.lead_sponsor_agency IS NOT DISTINCT FROM d.lead_sponsor_agency
    AND p.condition IS NOT DISTINCT FROM d.condition
GROUP BY p.lead_sponsor_agency, p.condition
