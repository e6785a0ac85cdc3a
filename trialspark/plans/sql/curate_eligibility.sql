-- Curated eligibility: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct_number,
       eligibility_study_pop,
       eligibility_sampling_method,
       eligibility_criteria,
       eligibility_gender,
       eligibility_minimum_age,
       eligibility_maximum_age,
       eligibility_healthy_volunteers
    FROM clinical_studies_main
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY eligibility_study_pop NULLS LAST, eligibility_sampling_method NULLS LAST, eligibility_criteria NULLS LAST, eligibility_gender NULLS LAST, eligibility_minimum_age NULLS LAST, eligibility_maximum_age NULLS LAST, eligibility_healthy_volunteers NULLS LAST) = 1
