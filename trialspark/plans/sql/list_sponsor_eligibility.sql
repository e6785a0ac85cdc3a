-- Eligibility rules of modeled studies next to their sponsor-type responsible party.
SELECT e.nct_number, e.eligibility_study_pop, e.eligibility_sampling_method, e.eligibility_criteria,
       e.eligibility_gender, e.eligibility_minimum_age, e.eligibility_maximum_age,
       e.eligibility_healthy_volunteers, r.name_title, r.organization, r.investigator_affiliation,
       r.investigator_full_name
FROM clinical_studies_main e LEFT JOIN responsible_parties r ON e.nct_number = r.nct_number
WHERE r.type = 'Sponsor'
ORDER BY r.serialid, e.nct_number NULLS FIRST, e.eligibility_study_pop NULLS FIRST,
         e.eligibility_sampling_method NULLS FIRST, e.eligibility_criteria NULLS FIRST,
         e.eligibility_gender NULLS FIRST, e.eligibility_minimum_age NULLS FIRST,
         e.eligibility_maximum_age NULLS FIRST, e.eligibility_healthy_volunteers NULLS FIRST,
         r.name_title NULLS FIRST, r.organization NULLS FIRST, r.investigator_affiliation NULLS FIRST,
         r.investigator_full_name NULLS FIRST
LIMIT 12
