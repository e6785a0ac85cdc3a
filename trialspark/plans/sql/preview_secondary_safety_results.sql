-- Preview of staged clinical_results: secondary results flagged as safety issues.
SELECT type, title, time_frame FROM clinical_results
WHERE type = 'Secondary' AND safety_issue = true
ORDER BY nct_number NULLS FIRST, type NULLS FIRST, title NULLS FIRST, time_frame NULLS FIRST
LIMIT 10
