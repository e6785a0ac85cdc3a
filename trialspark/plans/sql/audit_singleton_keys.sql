-- Registry numbers held by exactly one staged row.
SELECT 'clinical_studies_main' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM clinical_studies_main GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'arm_groups' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM arm_groups GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'clinical_results' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM clinical_results GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'collaborators' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM collaborators GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'contacts' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM contacts GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'interventions' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM interventions GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'locations' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM locations GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'primary_outcomes' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM primary_outcomes GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'secondary_outcomes' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM secondary_outcomes GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'other_outcomes' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM other_outcomes GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'responsible_parties' AS table_name, CAST(nct_number AS VARCHAR) AS key_value
FROM responsible_parties GROUP BY nct_number HAVING count(*) = 1
UNION ALL
SELECT 'cohort_trials' AS table_name, CAST(nct AS VARCHAR) AS key_value
FROM cohort_trials GROUP BY nct HAVING count(*) = 1
