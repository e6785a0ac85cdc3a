-- Preview of staged other_outcomes: adverse-event outcomes flagged as safety issues.
SELECT * FROM other_outcomes
WHERE measure = 'Adverse events' AND safety_issue = true
ORDER BY nct_number NULLS FIRST, nct_number NULLS FIRST, measure NULLS FIRST, time_frame NULLS FIRST, safety_issue NULLS FIRST, outcome_description NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
