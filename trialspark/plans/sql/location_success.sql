-- Studies with a site in each city, and how they ended.
WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
counted AS (
    SELECT facility_country, facility_city, count(DISTINCT nct_number) AS studies,
           count(DISTINCT nct_number) FILTER (WHERE overall_status = 'Completed') AS completed,
           count(DISTINCT nct_number) FILTER (WHERE overall_status = 'Terminated') AS terminated
    FROM studies JOIN locations USING (nct_number)
    GROUP BY ALL
)
SELECT *, completed / nullif(completed + terminated, 0) AS completed_share FROM counted
