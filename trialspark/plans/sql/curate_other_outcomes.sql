-- Curated other_outcomes: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct_number,
       measure,
       time_frame,
       safety_issue,
       outcome_description AS description,
       serialid
    FROM other_outcomes
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, measure NULLS LAST, time_frame NULLS LAST, safety_issue NULLS LAST, description NULLS LAST) = 1
