-- Share of studies not terminated up to each day after the start, estimated per phase.
WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
lengths AS (
    SELECT phase, overall_status = 'Terminated' AS ended,
           CAST(CASE WHEN overall_status IN ('Completed', 'Terminated') THEN completion_date ELSE verification_date END AS DATE)
               - CAST(start_date AS DATE) AS days
    FROM studies WHERE overall_status IS DISTINCT FROM 'Withdrawn'
),
events AS (
    SELECT phase, days, count(*) FILTER (WHERE ended) AS terminated FROM lengths WHERE days >= 0 GROUP BY phase, days
),
risks AS (
    SELECT phase, CAST(days AS INTEGER) AS days, terminated,
           (SELECT count(*) FROM lengths l WHERE l.phase IS NOT DISTINCT FROM e.phase AND l.days >= e.days) AS at_risk
    FROM events e WHERE terminated > 0
)
SELECT phase, days, at_risk, terminated,
       product(1 - terminated / at_risk) OVER (PARTITION BY phase ORDER BY days) AS surviving_share
FROM risks
