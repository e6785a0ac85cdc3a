-- Preview of staged clinical_studies_main: terminated HIV Infections studies.
SELECT official_title, overall_status, enrollment, enrollment_type, eligibility_gender, eligibility_minimum_age, condition, phase FROM clinical_studies_main
WHERE overall_status = 'Terminated' AND condition = 'HIV Infections'
ORDER BY nct_number NULLS FIRST, official_title NULLS FIRST, overall_status NULLS FIRST, enrollment NULLS FIRST, enrollment_type NULLS FIRST, eligibility_gender NULLS FIRST, eligibility_minimum_age NULLS FIRST, condition NULLS FIRST, phase NULLS FIRST
LIMIT 10
