-- Curated results flagged as safety issues per type.
WITH results AS (
    SELECT * FROM clinical_results
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT type, count(*) AS safety_issue FROM results WHERE safety_issue = true GROUP BY type
