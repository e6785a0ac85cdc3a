-- Modeled arm_groups: every staged row, modeled columns in order.
SELECT nct_number,
       arm_group_label,
       arm_group_type,
       description,
       serialid
FROM arm_groups
