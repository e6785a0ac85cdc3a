-- Rows, distinct keys and duplicated keys of every curated table.
WITH c_clinical_studies_main AS (
    SELECT * FROM (SELECT nct_number, org_study_id, secondary_id, official_title, brief_summary, overall_status, enrollment, enrollment_type, CAST(start_date AS DATE) AS start_date, CAST(completion_date AS DATE) AS completion_date, condition, number_of_arms, number_of_groups, phase, study_type, study_design, CAST(first_received_date AS DATE) AS first_received_date, CAST(verification_date AS DATE) AS verification_date, lead_sponsor_agency, lead_sponsor_agency_class, overall_official_last_name AS official_full_name, overall_official_affiliation, serialid FROM clinical_studies_main)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, org_study_id NULLS LAST, secondary_id NULLS LAST, official_title NULLS LAST, brief_summary NULLS LAST, overall_status NULLS LAST, enrollment NULLS LAST, enrollment_type NULLS LAST, start_date NULLS LAST, completion_date NULLS LAST, condition NULLS LAST, number_of_arms NULLS LAST, number_of_groups NULLS LAST, phase NULLS LAST, study_type NULLS LAST, study_design NULLS LAST, first_received_date NULLS LAST, verification_date NULLS LAST, lead_sponsor_agency NULLS LAST, lead_sponsor_agency_class NULLS LAST, official_full_name NULLS LAST, overall_official_affiliation NULLS LAST) = 1
),
c_eligibility AS (
    SELECT * FROM (SELECT nct_number, eligibility_study_pop, eligibility_sampling_method, eligibility_criteria, eligibility_gender, eligibility_minimum_age, eligibility_maximum_age, eligibility_healthy_volunteers FROM clinical_studies_main)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY eligibility_study_pop NULLS LAST, eligibility_sampling_method NULLS LAST, eligibility_criteria NULLS LAST, eligibility_gender NULLS LAST, eligibility_minimum_age NULLS LAST, eligibility_maximum_age NULLS LAST, eligibility_healthy_volunteers NULLS LAST) = 1
),
c_arm_groups AS (
    SELECT * FROM (SELECT nct_number, arm_group_label, arm_group_type, description, serialid FROM arm_groups)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, arm_group_label NULLS LAST, arm_group_type NULLS LAST, description NULLS LAST) = 1
),
c_clinical_results AS (
    SELECT * FROM (SELECT nct_number, type, title, time_frame, safety_issue, results_population, serialid FROM clinical_results)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, type NULLS LAST, title NULLS LAST, time_frame NULLS LAST, safety_issue NULLS LAST, results_population NULLS LAST) = 1
),
c_collaborators AS (
    SELECT * FROM (SELECT nct_number, collaborator_agency, collaborator_agency_class, serialid FROM collaborators)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, collaborator_agency NULLS LAST, collaborator_agency_class NULLS LAST) = 1
),
c_contacts AS (
    SELECT * FROM (SELECT nct_number, last_name, phone, phone_ext, email, serialid FROM contacts)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, last_name NULLS LAST, phone NULLS LAST, phone_ext NULLS LAST, email NULLS LAST) = 1
),
c_interventions AS (
    SELECT * FROM (SELECT nct_number, intervention_type, intervention_name, arm_group_label, serialid FROM interventions)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, intervention_type NULLS LAST, intervention_name NULLS LAST, arm_group_label NULLS LAST) = 1
),
c_locations AS (
    SELECT * FROM (SELECT nct_number, facility_name, facility_city, facility_state, facility_zip, facility_country, serialid FROM locations)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, facility_name NULLS LAST, facility_city NULLS LAST, facility_state NULLS LAST, facility_zip NULLS LAST, facility_country NULLS LAST) = 1
),
c_responsible_parties AS (
    SELECT * FROM (SELECT nct_number, name_title, organization, type, investigator_affiliation, investigator_full_name, investigator_title, serialid FROM responsible_parties)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, name_title NULLS LAST, organization NULLS LAST, type NULLS LAST, investigator_affiliation NULLS LAST, investigator_full_name NULLS LAST, investigator_title NULLS LAST) = 1
),
c_primary_outcomes AS (
    SELECT * FROM (SELECT nct_number, measure, time_frame, safety_issue, description, serialid FROM primary_outcomes)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, measure NULLS LAST, time_frame NULLS LAST, safety_issue NULLS LAST, description NULLS LAST) = 1
),
c_secondary_outcomes AS (
    SELECT * FROM (SELECT nct_number, measure, time_frame, safety_issue, description, serialid FROM secondary_outcomes)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, measure NULLS LAST, time_frame NULLS LAST, safety_issue NULLS LAST, description NULLS LAST) = 1
),
c_other_outcomes AS (
    SELECT * FROM (SELECT nct_number, measure, time_frame, safety_issue, outcome_description AS description, serialid FROM other_outcomes)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid NULLS LAST, measure NULLS LAST, time_frame NULLS LAST, safety_issue NULLS LAST, description NULLS LAST) = 1
),
c_cohort_trials AS (
    SELECT * FROM (SELECT nct AS nct_number, sponsor, title, start_year, start_month, phase, condition FROM cohort_trials)
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY sponsor NULLS LAST, title NULLS LAST, start_year NULLS LAST, start_month NULLS LAST, phase NULLS LAST, condition NULLS LAST) = 1
)
SELECT 'clinical_studies_main' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_clinical_studies_main GROUP BY nct_number)
UNION ALL
SELECT 'eligibility' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_eligibility GROUP BY nct_number)
UNION ALL
SELECT 'arm_groups' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_arm_groups GROUP BY nct_number)
UNION ALL
SELECT 'clinical_results' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_clinical_results GROUP BY nct_number)
UNION ALL
SELECT 'collaborators' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_collaborators GROUP BY nct_number)
UNION ALL
SELECT 'contacts' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_contacts GROUP BY nct_number)
UNION ALL
SELECT 'interventions' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_interventions GROUP BY nct_number)
UNION ALL
SELECT 'locations' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_locations GROUP BY nct_number)
UNION ALL
SELECT 'responsible_parties' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_responsible_parties GROUP BY nct_number)
UNION ALL
SELECT 'primary_outcomes' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_primary_outcomes GROUP BY nct_number)
UNION ALL
SELECT 'secondary_outcomes' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_secondary_outcomes GROUP BY nct_number)
UNION ALL
SELECT 'other_outcomes' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_other_outcomes GROUP BY nct_number)
UNION ALL
SELECT 'cohort_trials' AS table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT nct_number, count(*) AS n FROM c_cohort_trials GROUP BY nct_number)
