-- Modeled interventions: every staged row, modeled columns in order.
SELECT nct_number,
       intervention_type,
       intervention_name,
       arm_group_label,
       serialid
FROM interventions
