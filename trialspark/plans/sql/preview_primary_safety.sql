-- Preview of staged primary_outcomes: safety outcomes flagged as safety issues.
SELECT * FROM primary_outcomes
WHERE measure = 'Safety' AND safety_issue = true
ORDER BY nct_number NULLS FIRST, nct_number NULLS FIRST, measure NULLS FIRST, time_frame NULLS FIRST, safety_issue NULLS FIRST, description NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
