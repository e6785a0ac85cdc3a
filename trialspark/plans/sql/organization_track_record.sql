-- Studies that each organization leads or supports, and how they ended.
WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
roles AS (
    SELECT nct_number, overall_status, lead_sponsor_agency AS name, true AS leads FROM studies
    UNION ALL
    SELECT nct_number, overall_status, collaborator_agency, false FROM studies JOIN collaborators USING (nct_number)
),
named AS (
    SELECT *, lower(regexp_replace(trim(name, ' '), ' +', ' ', 'g')) AS organization FROM roles
),
counted AS (
    SELECT organization, count(DISTINCT name) AS spellings,
           count(DISTINCT nct_number) FILTER (WHERE leads) AS led,
           count(DISTINCT nct_number) FILTER (WHERE NOT leads) AS supported,
           count(DISTINCT nct_number) FILTER (WHERE overall_status = 'Completed') AS completed,
           count(DISTINCT nct_number) FILTER (WHERE overall_status = 'Terminated') AS terminated
    FROM named WHERE organization <> '' GROUP BY organization
)
SELECT *, completed / nullif(completed + terminated, 0) AS completed_share FROM counted
