-- Curated results not flagged as safety issues per type.
WITH results AS (
    SELECT * FROM clinical_results
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT type, count(*) AS non_safety_issue FROM results WHERE safety_issue = false GROUP BY type
