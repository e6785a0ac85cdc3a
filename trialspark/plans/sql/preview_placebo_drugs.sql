-- Preview of staged interventions: placebo drugs.
SELECT * FROM interventions
WHERE intervention_type = 'Drug' AND intervention_name = 'Placebo'
ORDER BY nct_number NULLS FIRST, nct_number NULLS FIRST, intervention_type NULLS FIRST, intervention_name NULLS FIRST, description NULLS FIRST, arm_group_label NULLS FIRST, other_name NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
