-- Preview of staged arm_groups: experimental arms.
SELECT * FROM arm_groups
WHERE arm_group_type = 'Experimental'
ORDER BY nct_number NULLS FIRST, nct_number NULLS FIRST, arm_group_label NULLS FIRST, arm_group_type NULLS FIRST, description NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
