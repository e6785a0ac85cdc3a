-- Curated clinical_results: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct_number,
       type,
       title,
       time_frame,
       safety_issue,
       results_population,
       serialid
    FROM clinical_results
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, type NULLS LAST, title NULLS LAST, time_frame NULLS LAST, safety_issue NULLS LAST, results_population NULLS LAST) = 1
