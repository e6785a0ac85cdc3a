-- Rows against registry-number counts of every staged and modeled table
-- (a modeled table keeps every row of its staged source).
SELECT 'staging' AS layer, 'clinical_studies_main' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM clinical_studies_main
UNION ALL
SELECT 'staging' AS layer, 'arm_groups' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM arm_groups
UNION ALL
SELECT 'staging' AS layer, 'clinical_results' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM clinical_results
UNION ALL
SELECT 'staging' AS layer, 'collaborators' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM collaborators
UNION ALL
SELECT 'staging' AS layer, 'contacts' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM contacts
UNION ALL
SELECT 'staging' AS layer, 'interventions' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM interventions
UNION ALL
SELECT 'staging' AS layer, 'locations' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM locations
UNION ALL
SELECT 'staging' AS layer, 'primary_outcomes' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM primary_outcomes
UNION ALL
SELECT 'staging' AS layer, 'secondary_outcomes' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM secondary_outcomes
UNION ALL
SELECT 'staging' AS layer, 'other_outcomes' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM other_outcomes
UNION ALL
SELECT 'staging' AS layer, 'responsible_parties' AS table_name, count(*) AS row_count,
       count(nct_number) AS non_null_keys, count(DISTINCT nct_number) AS distinct_keys
FROM responsible_parties
UNION ALL
SELECT 'staging' AS layer, 'cohort_trials' AS table_name, count(*) AS row_count,
       count(nct) AS non_null_keys, count(DISTINCT nct) AS distinct_keys
FROM cohort_trials
UNION ALL
SELECT 'modeled', 'clinical_studies_main', count(*), count(nct_number), count(DISTINCT nct_number)
FROM clinical_studies_main
UNION ALL
SELECT 'modeled', 'eligibility', count(*), count(nct_number), count(DISTINCT nct_number)
FROM clinical_studies_main
UNION ALL
SELECT 'modeled', 'arm_groups', count(*), count(nct_number), count(DISTINCT nct_number)
FROM arm_groups
UNION ALL
SELECT 'modeled', 'clinical_results', count(*), count(nct_number), count(DISTINCT nct_number)
FROM clinical_results
UNION ALL
SELECT 'modeled', 'collaborators', count(*), count(nct_number), count(DISTINCT nct_number)
FROM collaborators
UNION ALL
SELECT 'modeled', 'contacts', count(*), count(nct_number), count(DISTINCT nct_number)
FROM contacts
UNION ALL
SELECT 'modeled', 'contact_full', count(*), count(nct_number), count(DISTINCT nct_number)
FROM contacts
UNION ALL
SELECT 'modeled', 'interventions', count(*), count(nct_number), count(DISTINCT nct_number)
FROM interventions
UNION ALL
SELECT 'modeled', 'locations', count(*), count(nct_number), count(DISTINCT nct_number)
FROM locations
UNION ALL
SELECT 'modeled', 'responsible_parties', count(*), count(nct_number), count(DISTINCT nct_number)
FROM responsible_parties
UNION ALL
SELECT 'modeled', 'primary_outcomes', count(*), count(nct_number), count(DISTINCT nct_number)
FROM primary_outcomes
UNION ALL
SELECT 'modeled', 'secondary_outcomes', count(*), count(nct_number), count(DISTINCT nct_number)
FROM secondary_outcomes
UNION ALL
SELECT 'modeled', 'other_outcomes', count(*), count(nct_number), count(DISTINCT nct_number)
FROM other_outcomes
UNION ALL
SELECT 'modeled', 'cohort_trials', count(*), count(nct), count(DISTINCT nct)
FROM cohort_trials
