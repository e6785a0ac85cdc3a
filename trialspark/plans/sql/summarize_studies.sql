-- Each curated study with counts of its staged child rows, copies aside.
WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
outcome_rows AS (
    SELECT DISTINCT 1 AS part, nct_number, serialid, safety_issue FROM primary_outcomes
    UNION ALL SELECT DISTINCT 2, nct_number, serialid, safety_issue FROM secondary_outcomes
    UNION ALL SELECT DISTINCT 3, nct_number, serialid, safety_issue FROM other_outcomes
),
arms AS (SELECT nct_number, count(DISTINCT serialid) AS n FROM arm_groups GROUP BY ALL),
drugs AS (SELECT nct_number, count(DISTINCT serialid) AS n FROM interventions GROUP BY ALL),
partners AS (SELECT nct_number, count(DISTINCT serialid) AS n FROM collaborators GROUP BY ALL),
results AS (SELECT nct_number, count(DISTINCT serialid) AS n FROM clinical_results GROUP BY ALL),
sites AS (
    SELECT nct_number, count(DISTINCT serialid) AS n,
           string_agg(DISTINCT facility_country, ', ' ORDER BY facility_country) AS country_list
    FROM locations GROUP BY nct_number
),
outcomes AS (
    SELECT nct_number, count(*) AS n, count(*) FILTER (WHERE safety_issue) AS safety FROM outcome_rows GROUP BY nct_number
)
SELECT s.nct_number, s.overall_status, s.phase, s.lead_sponsor_agency, coalesce(arms.n, 0) AS arms,
       coalesce(drugs.n, 0) AS interventions, coalesce(partners.n, 0) AS collaborators, coalesce(sites.n, 0) AS sites,
       sites.country_list, coalesce(outcomes.n, 0) AS outcomes, coalesce(outcomes.safety, 0) AS safety_outcomes,
       coalesce(results.n, 0) AS results
FROM studies s
LEFT JOIN arms USING (nct_number) LEFT JOIN drugs USING (nct_number) LEFT JOIN partners USING (nct_number)
LEFT JOIN sites USING (nct_number) LEFT JOIN outcomes USING (nct_number) LEFT JOIN results USING (nct_number)
