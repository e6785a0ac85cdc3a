-- Curated interventions: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct_number,
       intervention_type,
       intervention_name,
       arm_group_label,
       serialid
    FROM interventions
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, intervention_type NULLS LAST, intervention_name NULLS LAST, arm_group_label NULLS LAST) = 1
