-- Curated arm_groups: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct_number,
       arm_group_label,
       arm_group_type,
       description,
       serialid
    FROM arm_groups
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, arm_group_label NULLS LAST, arm_group_type NULLS LAST, description NULLS LAST) = 1
