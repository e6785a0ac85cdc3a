-- Preview of staged cohort_trials: trials of one cohort sponsor.
SELECT * FROM cohort_trials
WHERE sponsor = 'Altrava Pharma'
ORDER BY nct NULLS FIRST, nct NULLS FIRST, sponsor NULLS FIRST, title NULLS FIRST, summary NULLS FIRST, start_year NULLS FIRST, start_month NULLS FIRST, phase NULLS FIRST, enrollment NULLS FIRST, status NULLS FIRST, condition NULLS FIRST
LIMIT 5
