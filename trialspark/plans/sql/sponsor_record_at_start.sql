-- Each study with its lead sponsor's earlier completed and terminated studies.
WITH studies AS (
    SELECT *, CAST(start_date AS DATE) AS started, CAST(completion_date AS DATE) AS ended FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
counted AS (
    SELECT s.nct_number, s.lead_sponsor_agency, s.started AS start_date, s.overall_status,
           count(*) FILTER (WHERE e.overall_status = 'Completed') AS completed,
           count(*) FILTER (WHERE e.overall_status = 'Terminated') AS terminated
    FROM studies s LEFT JOIN studies e ON s.lead_sponsor_agency = e.lead_sponsor_agency AND e.ended < s.started
    WHERE s.lead_sponsor_agency IS NOT NULL AND s.started IS NOT NULL
    GROUP BY ALL
)
SELECT *, completed / nullif(completed + terminated, 0) AS completed_share FROM counted
