-- Modeled eligibility: every staged row, modeled columns in order.
SELECT nct_number,
       eligibility_study_pop,
       eligibility_sampling_method,
       eligibility_criteria,
       eligibility_gender,
       eligibility_minimum_age,
       eligibility_maximum_age,
       eligibility_healthy_volunteers
FROM clinical_studies_main
