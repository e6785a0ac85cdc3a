-- Modeled cohort_trials: every staged row, modeled columns in order.
SELECT nct AS nct_number,
       sponsor,
       title,
       start_year,
       start_month,
       phase,
       condition
FROM cohort_trials
