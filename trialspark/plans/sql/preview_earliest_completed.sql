-- Preview of staged cohort_trials: earliest-starting completed cohort trials.
SELECT * FROM cohort_trials
WHERE status = 'Completed'
ORDER BY start_year NULLS FIRST, nct NULLS FIRST, sponsor NULLS FIRST, title NULLS FIRST, summary NULLS FIRST, start_year NULLS FIRST, start_month NULLS FIRST, phase NULLS FIRST, enrollment NULLS FIRST, status NULLS FIRST, condition NULLS FIRST
LIMIT 5
