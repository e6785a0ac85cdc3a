-- Curated cohort_trials: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct AS nct_number,
       sponsor,
       title,
       start_year,
       start_month,
       phase,
       condition
    FROM cohort_trials
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY sponsor NULLS LAST, title NULLS LAST, start_year NULLS LAST, start_month NULLS LAST, phase NULLS LAST, condition NULLS LAST) = 1
